"""Settled readings, bills, outages, forecast errors, image purges and identity
pairs against their DuckDB statements, and the tables that their jobs write."""

from __future__ import annotations

import tempfile

import pytest

from gridlens.operators import batches as B
from gridlens.operators import modelling as M
from gridlens.plans import settlement as P
from gridlens.plans import storage as ST
from table_checks import duck_rows


def test_a_month_is_priced_once(spark):
    from gridlens.operators.settlement import monthly_bills
    rows = spark.sql("""SELECT 1L AS meter_id, timestamp_ntz'2024-03-01 00:00:00' AS ts, 600.0D AS kwh
                        UNION ALL SELECT 1L, timestamp_ntz'2024-03-31 23:59:59', 400.0D""")
    bill = monthly_bills(rows).first()
    assert (bill.kwh, bill.n_days) == (1000.0, 2)
    assert [round(x, 4) for x in (bill.net, bill.vat, bill.gross)] == [242.95, 46.1605, 289.1105]


READINGS = "reading_id long, meter_id long, ts timestamp_ntz, kwh double, received_at timestamp_ntz"


def _readings(spark, rows):
    import datetime as dt
    at = dt.datetime.fromisoformat
    return spark.createDataFrame([(i, 1, at(ts), kwh, at(got)) for i, (ts, kwh, got) in enumerate(rows)], READINGS)


def test_late_readings_correct_the_issued_bill(spark):
    from gridlens.operators.settlement import bill_adjustments
    rows = [("2024-01-31 23:00", 100.0, "2024-02-01 00:00"),
            ("2024-01-31 23:00", 50.0, "2024-02-05 00:00"),   # a correction at the moment of issue is late
            ("2024-02-01 00:00", 10.0, "2024-03-04 23:59"),   # in time: no row for February
            ("2024-03-01 00:00", 20.0, "2024-06-01 00:00")]   # March was billed with nothing
    got = {r.month.month: r for r in bill_adjustments(_readings(spark, rows)).collect()}
    assert got.keys() == {1, 3}
    assert (got[1].billed_kwh, got[1].settled_kwh, got[1].n_late, got[1].adjustment) == (100.0, 50.0, 1, -9.1)
    assert (got[3].billed_kwh, got[3].billed_gross, got[3].adjustment) == (0.0, 0.0, 2.9)


def test_projection_ignores_what_came_later(spark):
    import datetime as dt
    from gridlens.operators.settlement import project_month_bill
    early = [("2024-02-20 10:00", 30.0, "2024-02-20 11:00"), ("2024-03-02 10:00", 10.0, "2024-03-02 11:00")]
    late = [("2024-03-03 10:00", 99.0, "2024-03-30 11:00"), ("2024-03-30 00:00", 99.0, "2024-03-30 11:00")]
    forecasts = spark.sql("""SELECT 1L AS row_id, 1L AS meter_id, date'2024-03-31' AS date, 5.0D AS total_active_pow,
                                    timestamp_ntz'2024-03-01 00:00:00' AS written_at
                             UNION ALL SELECT 2L, 1L, date'2024-03-31', 500.0D, timestamp_ntz'2024-03-30 00:00:00'""")
    got = [project_month_bill(_readings(spark, r), forecasts, dt.date(2024, 3, 30)).collect() for r in (early, early + late)]
    assert got[0] == got[1] and len(got[0]) == 1
    # The 30 days before begin on 29 February: 10 kWh on one day is the mean for the day without a forecast.
    assert (got[0][0].measured_kwh, got[0][0].forecast_kwh, got[0][0].n_forecast) == (10.0, 15.0, 1)


def test_dayfirst_lines(spark):
    from gridlens.sources.uploads import dayfirst_readings
    text = ["Date;Time;Global_active_power", "03/04/2024;10:30;1.5", "2024-04-03;10:30:05;2", "31/02/2024;10:30;1",
            "03/04/2024;;1", "03/04/2024 09:00;10:30;1", ";2024-04-03;1", "03/04/2024;10:30", "03/04/2024;10:30;1,5"]
    lines = spark.createDataFrame([(1, "a.TXT", i + 1, t) for i, t in enumerate(text)],
                                  "file_id long, file_name string, line_no int, line string")
    got = {r.line_no: (str(r.ts), r.kwh) for r in dayfirst_readings(lines).collect()}
    assert got == {2: ("2024-04-03 10:30:00", 1.5), 3: ("2024-04-03 10:30:05", 2.0)}


def test_every_meter_gets_its_batch(spark, small_dir):
    rows = ST.publish_batch_log(spark, small_dir).collect()
    _, want = duck_rows(small_dir, """
        WITH n AS (SELECT DISTINCT meter_id, date FROM forecast_rows WHERE source = 'XGBoost' AND date IS NOT NULL),
        b AS (SELECT meter_id, count(*) AS n, min(date) AS a, max(date) AS z FROM n GROUP BY meter_id)
        SELECT b.*, (SELECT count(*) FROM published_forecasts p
                     WHERE p.meter_id = b.meter_id AND p.date BETWEEN b.a AND b.z) FROM b""")
    got = {(r.meter_id, r.total_predictions, r.first_date, r.last_date, r.n_removed) for r in rows}
    assert got == set(want) and {r.status for r in rows} == {"COMPLETED"}
    assert len({r.batch_id for r in rows}) == len(rows)


def test_batches_avoid_logged_seconds(spark):
    import datetime as dt
    now = dt.datetime(2024, 5, 1, 12, 0, 0)
    log = spark.createDataFrame([("xgb_batch_20240501_120000_00000001",)], "batch_id string")
    assert B.free_second(log, now) == dt.datetime(2024, 5, 1, 12, 0, 1)


def test_backtest_learns_from_the_past_alone(spark):
    """A weekly pattern is forecast better than by its mean, whatever the held-out days say."""
    series = """SELECT 7L AS meter_id, date_add(date'2024-01-01', CAST(id AS int)) AS date,
                       CASE WHEN id % 7 < 5 THEN 100.0D ELSE 20.0D END + {extra} AS kwh FROM range(200)"""
    plain = M.backtest(spark.sql(series.format(extra="id % 3"))).collect()
    other = M.backtest(spark.sql(series.format(extra="CASE WHEN id >= 170 THEN 900 ELSE id % 3 END"))).collect()
    assert sorted(r.lead_days for r in plain) == list(range(1, 31))
    assert {r.date: r.forecast_kwh for r in plain} == {r.date: r.forecast_kwh for r in other}
    errors = M.backtest_errors(spark.createDataFrame(plain)).first()
    assert errors.forecast_error < errors.mean_error


def test_settled_table_is_stored(spark, small_dir):
    stored = P.store_settled_readings(spark, small_dir, tempfile.mkdtemp(prefix="settled-") + "/settled")
    assert stored.count() == P.settle_readings(spark, small_dir).count()
