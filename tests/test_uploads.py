"""Uploaded file parsing against DuckDB statements, plus hand-made files."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_same_rows
from gridlens.plans import uploads as P
from gridlens.sources import uploads as U

CASES = [
    (P.upload_file_status, P.UPLOAD_FILE_STATUS_SQL),
    (P.ingest_upload_files, P.INGEST_UPLOAD_FILES_SQL),
    (P.select_series, P.SELECT_SERIES_SQL),
    (P.backfill_history, P.BACKFILL_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _lines(spark, files):
    at = dt.datetime(2025, 1, 1)
    rows = [(fid, name, i + 1, line, at) for fid, name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, line_no int, line string, uploaded_at timestamp_ntz")


def test_detection_rules(spark):
    # Made-up upload files with deliberately dirty cells: byte-order mark, comma
    # decimal, "?", a blank line and an impossible date.
    files = [
        (1, "a.TXT", ["\ufeffDate;Time;Global_active_power", "01/02/2024;00:00:00;1.5", "02/02/2024;00:00:00;1,5", ""]),
        (2, "b.csv", ["Date,Reactive_power,kwh", "2024-02-01,3,4"]),
        (3, "c.csv", ["kwh", "1", "?", "3"]),
        (4, "d.csv", ["index,reading", "1,2"]),
        (5, "e.csv", ["date,power", "2024-02-30,1"]),
    ]
    df = _lines(spark, files)
    st = {r.file_id: r for r in U.upload_status(df).collect()}
    assert st[1].separator == ";" and st[1].date_column == "Date" and st[1].value_column == "Global_active_power"
    assert st[1].status == "ok" and st[1].data_lines == 2 and st[1].rows_kept == 1
    assert st[2].value_column == "Reactive_power"
    assert st[3].date_column is None and st[3].status == "ok" and st[3].rows_kept == 2
    assert st[4].status == "no_value_column" and st[4].rows_kept == 0
    assert st[5].status == "bad_date"
    got = {(r.file_id, r.line_no): (r.ts, r.kwh) for r in U.upload_readings(df).collect()}
    assert got[(1, 2)] == (dt.datetime(2024, 2, 1), 1.5)
    assert got[(2, 2)] == (dt.datetime(2024, 2, 1), 3.0)
    # Undated lines are numbered before invalid values are dropped.
    assert got[(3, 2)][0] == dt.datetime(2023, 1, 1) and got[(3, 4)][0] == dt.datetime(2023, 1, 3)
    assert (3, 3) not in got and not any(k[0] in (4, 5) for k in got)


def test_files_on_disk_read_like_the_lines_table(spark, tmp_path):
    # Made-up files written for the test.
    (tmp_path / "a.txt").write_bytes("Date;Time;Global_active_power\r\n01/02/2024;00:00:00;1.5\r\n".encode())
    (tmp_path / "b.csv").write_text("kwh\n2\n3\n")
    lines = U.read_upload_files(spark, str(tmp_path))
    by_name = {}
    for r in lines.collect():
        by_name.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_name["a.txt"])[:2] == [(1, "Date;Time;Global_active_power"), (2, "01/02/2024;00:00:00;1.5")]
    got = sorted((r.ts, r.kwh) for r in U.upload_readings(lines).collect())
    assert (dt.datetime(2024, 2, 1), 1.5) in got and (dt.datetime(2023, 1, 2), 3.0) in got


def test_large_files_are_numbered_across_tasks(spark, tmp_path):
    # Made-up files of several pieces; line breaks fall anywhere in a piece.
    texts = {"long.csv": [f"2024-01-01,{'9' * (i % 37)}" for i in range(3000)], "short.csv": ["kwh", "", "2"], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(x + "\n" for x in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        rows = U.read_upload_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, lines in texts.items():
        got = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("/" + name))
        assert got == list(enumerate(lines, 1))


def test_days_without_readings_come_from_the_latest_file(spark):
    from gridlens.operators import history as H
    day = dt.date
    # Made-up uploads: a repeated line, a second and later file, one of an unknown meter and one of a shared code.
    files = [(1, "up/A/a.csv", ["date,kwh", "2024-01-01,5", "2024-01-02,5", "2024-01-02,5", "2024-01-02 10:00,1"]),
             (2, "up/A/b.csv", ["date,kwh", "2024-01-03,7"]), (3, "up/A/c.csv", ["date,kwh", "2024-01-03,8"]),
             (4, "up/X/d.csv", ["date,kwh", "2024-01-03,9"]), (5, "up/B/e.csv", ["date,kwh", "2024-01-03,9"]),
             (6, "up/A/f.csv", ["kwh", "9"]), (7, "up/A/g.csv", ["date,x", "2024-01-03,9"])]
    lines = _lines(spark, files)
    meters = spark.createDataFrame([(10, "A"), (11, "B"), (12, "B")], "meter_id long, meter_code string")
    daily = spark.createDataFrame([(10, day(2024, 1, 1), 1.0)], "meter_id long, date date, kwh double")
    readings, status = U.readings_and_status(lines)
    matched = H.files_of_meters(status, meters)
    assert {r.file_id: r.reason for r in matched.collect()} == {
        1: None, 2: None, 3: None, 4: "no_meter", 5: "several_meters", 6: "no_date_column", 7: "no_value_column"}
    got = {tuple(r) for r in H.backfill_history(daily, readings, U.cleaned_lines(lines), matched).collect()}
    assert got == {(10, day(2024, 1, 1), 1.0, None), (10, day(2024, 1, 2), 6.0, 1), (10, day(2024, 1, 3), 8.0, 3)}


def test_completed_history_is_stored(spark, small_dir, tmp_path):
    from gridlens.sources.stored import StoredTable
    left_out = P.store_completed_history(spark, small_dir, str(tmp_path / "history"))
    assert {r.reason for r in left_out.collect()} <= {"no_date_column", "no_value_column", "bad_date", "no_meter", "several_meters"}
    assert StoredTable(spark, str(tmp_path / "history")).read().count() == P.backfill_history(spark, small_dir).count()
