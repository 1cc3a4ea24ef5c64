"""Forecast alignment, metrics, totals, upkeep, batches and dashboards against
their DuckDB statements."""

from __future__ import annotations

import json
import math

import pytest

from table_checks import assert_same_rows, duck_rows
from gridlens.plans import forecast_tables as P

# Display columns rounded from sums whose last bit depends on summation order
# may differ by one unit in the last place.
ROUNDED = {"day_lookup": 0.0101, "day_error": 0.101}

CASES = [
    (P.date_spine, P.DATE_SPINE_SQL),
    (P.align_daily, P.ALIGN_DAILY_SQL),
    (P.fill_missing, P.FILL_MISSING_SQL),
    (P.day_lookup, P.DAY_LOOKUP_SQL),
    (P.day_error, P.DAY_ERROR_SQL),
    (P.consumption_band, P.CONSUMPTION_BAND_SQL),
    (P.forecast_accuracy, P.FORECAST_ACCURACY_SQL),
    (P.forecast_deviation, P.FORECAST_DEVIATION_SQL),
    (P.forecast_precision, P.FORECAST_PRECISION_SQL),
    (P.forecast_cost_summary, P.FORECAST_COST_SUMMARY_SQL),
    (P.fleet_dashboard, P.FLEET_DASHBOARD_SQL),
    (P.dashboard_kpis, P.DASHBOARD_KPIS_SQL),
    (P.forecast_totals, P.FORECAST_TOTALS_SQL),
    (P.count_over_limit, P.COUNT_OVER_LIMIT_SQL),
    (P.flat_cost, P.FLAT_COST_SQL),
    (P.list_forecasts, P.LIST_FORECASTS_SQL),
    (P.read_forecast_source, P.READ_FORECAST_SOURCE_SQL),
    (P.dedupe_forecasts, P.DEDUPE_FORECASTS_SQL),
    (P.replace_source_forecasts, P.REPLACE_SOURCE_FORECASTS_SQL),
    (P.publish_forecasts, P.PUBLISH_FORECASTS_SQL),
    (P.batch_status, P.BATCH_STATUS_SQL),
    (P.recent_batches, P.RECENT_BATCHES_SQL),
    (P.activity_feed, P.ACTIVITY_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql, ROUNDED.get(job.__name__))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ROUNDED.get(job.__name__))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_json_parses_to_the_same_arrays(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = {r.meter_id: (r.n_days, json.loads(r.json)) for r in P.export_daily_json(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, P.EXPORT_DAILY_JSON_SQL)
    want = {m: (n, json.loads(j)) for m, n, j in rows}
    assert got.keys() == want.keys()
    for m, (n, doc) in got.items():
        wn, wdoc = want[m]
        assert n == wn and sorted(doc) == ["dates", "values"]
        assert doc["dates"] == wdoc["dates"] and doc["dates"] == sorted(doc["dates"])
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(doc["values"], wdoc["values"]))
        assert len(doc["values"]) == n
