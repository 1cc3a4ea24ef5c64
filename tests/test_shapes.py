"""Groups of meters by their consumption over the week."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridlens.operators import shapes
from gridlens.plans import daily_series as P


def _by_group(rows):
    groups: dict[int, list] = {}
    for r in rows:
        groups.setdefault(r.group_no, []).append(np.array(r.shape))
    return groups


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_meter_is_in_its_nearest_group(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = P.group_load_shapes(spark, data_dir).collect()
    assert len({r.meter_id for r in rows}) == len(rows)
    groups = _by_group(rows)
    assert sorted(groups) == list(range(1, min(6, len({tuple(r.shape) for r in rows})) + 1))
    means = {g: np.mean(s, axis=0) for g, s in groups.items()}
    for r in rows:
        away = {g: np.linalg.norm(np.array(r.shape) - m) for g, m in means.items()}
        assert r.distance == pytest.approx(away[r.group_no], abs=1e-9)
        assert away[r.group_no] <= 1.01 * min(away.values()) + 1e-9
    assert {(r.meter_id, r.group_no) for r in P.group_load_shapes(spark, data_dir).collect()} == {(r.meter_id, r.group_no) for r in rows}


def test_shapes_ignore_scale_and_incomplete_weeks(spark):
    monday = dt.date(2024, 1, 1)
    week = [5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 2.0]
    rows = [(m, monday + dt.timedelta(days=i), kwh * scale) for m, scale in ((1, 1.0), (2, 2.0), (3, -1.0)) for i, kwh in enumerate(week)]
    rows += [(4, monday, 1.0)]
    got = shapes.group_shapes(shapes.weekday_shapes(spark.createDataFrame(rows, "meter_id long, date date, kwh double"))).collect()
    assert {r.meter_id: r.shape for r in got} == {1: [x / 4 for x in week], 2: [x / 4 for x in week]}
    assert {(r.group_no, r.distance) for r in got} == {(1, 0.0)}


def test_clear_groups_are_found(spark):
    """Six made-up kinds of week, each with a little noise, come back as the six groups."""
    rng = np.random.default_rng(5)
    kinds = np.eye(7)[:6] * 3 + 0.5
    rows = [(i, (kinds[i % 6] + rng.normal(0, 0.01, 7)).tolist()) for i in range(300)]
    got = shapes.group_shapes(spark.createDataFrame(rows, "meter_id long, shape array<double>")).collect()
    assert len({(r.meter_id % 6, r.group_no) for r in got}) == 6 == len({r.group_no for r in got})


def test_no_meters(spark):
    assert shapes.group_shapes(spark.createDataFrame([], "meter_id long, shape array<double>")).count() == 0
