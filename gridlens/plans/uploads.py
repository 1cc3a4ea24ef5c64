"""Jobs over uploaded consumption files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import history as H
from gridlens.plans.daily_series import VALIDATED_SQL, daily
from gridlens.sources import uploads as U
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import load

UPLOAD_CTE = r"""
WITH l AS (
  SELECT file_id, file_name, line_no,
         regexp_replace(line, '[' || chr(65279) || chr(8203) || chr(8204) || chr(8205) || ']', '', 'g') AS t,
         CASE WHEN lower(file_name) LIKE '%.txt' THEN ';' ELSE ',' END AS sep
  FROM upload_lines),
ne AS (SELECT * FROM l WHERE t <> ''),
hd AS (SELECT file_id, any_value(file_name) AS file_name, any_value(sep) AS sep, arg_min(t, line_no) AS header,
              min(line_no) AS hline, count(*) - 1 AS data_lines FROM ne GROUP BY file_id),
det AS (SELECT *, string_split(header, sep) AS names,
          coalesce(list_position(list_transform(string_split(header, sep), lambda x: contains(lower(x), 'date')), true), 0) AS di,
          coalesce(list_position(list_transform(string_split(header, sep),
                   lambda x: regexp_matches(lower(x), 'consommation|power|energy|conso|kwh|kw|total_active_pow')), true), 0) AS vi
        FROM hd),
dl AS (
  SELECT n.file_id, n.line_no, d.di, d.vi,
         row_number() OVER (PARTITION BY n.file_id ORDER BY n.line_no) AS k,
         CASE WHEN d.di > 0 THEN trim(string_split(n.t, n.sep)[d.di], ' ' || chr(9) || chr(10) || chr(13)) END AS dcell,
         CASE WHEN d.vi > 0 THEN regexp_replace(string_split(n.t, n.sep)[d.vi], '^\s+|\s+$', '', 'g') END AS vcell
  FROM ne n JOIN det d USING (file_id) WHERE n.line_no > d.hline),
pl AS (
  SELECT *,
    CASE WHEN regexp_matches(dcell, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(dcell, '%Y-%m-%d')
         WHEN regexp_matches(dcell, '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d$') THEN try_strptime(dcell, '%Y-%m-%d %H:%M')
         WHEN regexp_matches(dcell, '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') THEN try_strptime(dcell, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(dcell, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(dcell, '%d/%m/%Y') END AS pts,
    CASE WHEN regexp_matches(vcell, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND isfinite(TRY_CAST(vcell AS DOUBLE)) THEN TRY_CAST(vcell AS DOUBLE) END AS kwh
  FROM dl),
st AS (
  SELECT d.file_id, d.file_name, d.sep AS separator,
         CASE WHEN d.di > 0 THEN d.names[d.di] END AS date_column,
         CASE WHEN d.vi > 0 THEN d.names[d.vi] END AS value_column,
         CASE WHEN d.vi = 0 THEN 'no_value_column'
              WHEN d.di > 0 AND coalesce((SELECT count(*) FROM pl WHERE pl.file_id = d.file_id AND pl.pts IS NULL), 0) > 0
              THEN 'bad_date' ELSE 'ok' END AS status,
         d.data_lines,
         (SELECT count(*) FROM pl WHERE pl.file_id = d.file_id AND pl.kwh IS NOT NULL) AS good
  FROM det d)"""

UPLOAD_FILE_STATUS_SQL = UPLOAD_CTE + """
SELECT file_id, file_name, separator, date_column, value_column, status, data_lines,
       CASE WHEN status = 'ok' THEN good ELSE 0 END AS rows_kept FROM st"""

INGEST_UPLOAD_FILES_SQL = UPLOAD_CTE + """
SELECT pl.file_id, pl.line_no,
       CASE WHEN pl.di > 0 THEN pl.pts ELSE TIMESTAMP '2023-01-01 00:00:00' + (pl.k - 1) * INTERVAL 1 DAY END AS ts,
       pl.kwh
FROM pl JOIN st USING (file_id) WHERE st.status = 'ok' AND pl.kwh IS NOT NULL"""

SELECT_SERIES_SQL = UPLOAD_CTE + """,
sel AS (SELECT file_id, hline, sep, list_position(list_transform(names, lambda x: lower(x)), 'date') AS a,
               list_position(list_transform(names, lambda x: lower(x)), 'total_active_pow') AS b
        FROM det WHERE list_contains(list_transform(names, lambda x: lower(x)), 'date')
          AND list_contains(list_transform(names, lambda x: lower(x)), 'total_active_pow')),
rows AS (
  SELECT n.file_id, n.line_no, string_split(n.t, n.sep)[s.b] AS value_text,
         trim(string_split(n.t, n.sep)[s.a], ' ' || chr(9) || chr(10) || chr(13)) AS dc
  FROM ne n JOIN sel s USING (file_id) WHERE n.line_no > s.hline),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(dc, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(dc, '%Y-%m-%d')
         WHEN regexp_matches(dc, '^\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d$') THEN try_strptime(dc, '%Y-%m-%d %H:%M')
         WHEN regexp_matches(dc, '^\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d$') THEN try_strptime(dc, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(dc, '^\\d{2}/\\d{2}/\\d{4}$') THEN try_strptime(dc, '%d/%m/%Y') END AS date
  FROM rows)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY date, line_no) AS INTEGER) AS position,
       line_no, date, value_text
FROM parsed WHERE file_id NOT IN (SELECT file_id FROM parsed WHERE date IS NULL)"""


INGEST_DAYFIRST_FILES_SQL = UPLOAD_CTE + r""",
cols AS (SELECT file_id, hline, sep, list_position(low, 'date') AS a, coalesce(list_position(low, 'time'), 0) AS t,
                list_position(list_transform(low, lambda x: trim(x) IN
                  ('total_active_pow', 'global_active_power', 'power', 'consommation')), true) AS b
         FROM (SELECT *, list_transform(names, lambda x: lower(x)) AS low FROM det)),
cut AS (SELECT n.file_id, n.line_no, c.t, trim(string_split(n.t, n.sep)[c.a]) AS d,
               CASE WHEN c.t > 0 THEN trim(string_split(n.t, n.sep)[c.t]) END AS h, trim(string_split(n.t, n.sep)[c.b]) AS v
        FROM ne n JOIN cols c USING (file_id) WHERE n.line_no > c.hline AND c.a > 0 AND c.b > 0),
stamped AS (SELECT *, regexp_replace(CASE WHEN t = 0 THEN d WHEN d <> '' AND h <> '' THEN d || ' ' || h END,
                                     '^(\d{2})/(\d{2})/(\d{4})', '\3-\2-\1') AS s FROM cut),
typed AS (SELECT file_id, line_no,
    CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')
         WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(s, '%Y-%m-%d %H:%M')
         WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS kwh
  FROM stamped)
SELECT * FROM typed WHERE ts IS NOT NULL AND kwh IS NOT NULL"""

BACKFILL_HISTORY_SQL = UPLOAD_CTE + "," + VALIDATED_SQL + """,
once AS (SELECT pl.file_id, ne.t, CAST(any_value(pl.pts) AS DATE) AS date, any_value(pl.kwh) AS kwh
         FROM pl JOIN st USING (file_id) JOIN ne USING (file_id, line_no)
         WHERE st.status = 'ok' AND pl.di > 0 AND pl.kwh IS NOT NULL GROUP BY pl.file_id, ne.t),
code AS (SELECT meter_code, min(meter_id) AS meter_id FROM meters GROUP BY meter_code HAVING count(*) = 1),
file AS (SELECT file_id, max(uploaded_at) AS came, nullif(regexp_extract(any_value(file_name), '([^/]*)/[^/]*$', 1), '') AS meter_code
         FROM upload_lines GROUP BY file_id),
total AS (SELECT meter_id, file_id, came, date, sum(kwh) AS kwh
          FROM once JOIN file USING (file_id) JOIN code USING (meter_code) GROUP BY ALL),
best AS (SELECT meter_id, date, arg_max(kwh, (came, file_id)) AS kwh, arg_max(file_id, (came, file_id)) AS file_id
         FROM total GROUP BY ALL)
SELECT meter_id, date, CASE WHEN d.n_readings IS NULL THEN b.kwh ELSE d.kwh END AS kwh,
       CASE WHEN d.n_readings IS NULL THEN b.file_id END AS file_id
FROM daily d FULL JOIN best b USING (meter_id, date)"""


def ingest_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every accepted uploaded file: ``file_id, line_no, ts, kwh``."""
    return U.upload_readings(load(spark, data_dir, "upload_lines"))


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per uploaded file: separator, detected columns, status and counts."""
    return U.upload_status(load(spark, data_dir, "upload_lines"))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and value cells of files with 'date' and 'total_active_pow' headers, by date."""
    return U.select_named_series(load(spark, data_dir, "upload_lines"))


def ingest_dayfirst_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of uploaded meter exports with day-first dates; bad lines are dropped, not whole files."""
    return U.dayfirst_readings(load(spark, data_dir, "upload_lines"))


def dayfirst_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: whether it has the date and value columns of a meter export."""
    lines = load(spark, data_dir, "upload_lines")
    return U.dayfirst_headers(U.cleaned_lines(lines)).select("file_id", "file_name", "status")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily history, completed from uploaded files where its own exports hold no readings."""
    return _completed(spark, data_dir)[0]


def _completed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = load(spark, data_dir, "upload_lines")
    readings, status = U.readings_and_status(lines)
    files = H.files_of_meters(status, load(spark, data_dir, "meters"))
    return H.backfill_history(daily(spark, data_dir), readings, U.cleaned_lines(lines), files), files


def store_completed_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the completed history at ``path``, partitioned by month; returns the files left out, with the reason."""
    history, files = _completed(spark, data_dir)
    StoredTable(spark, path).replace(history.withColumn("month", F.trunc("date", "month")), ["month"])
    return files.where("reason is not null").select("file_id", "file_name", "reason")
