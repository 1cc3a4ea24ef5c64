"""Uploaded consumption files stored one text line per row.

A file's first non-empty line is its header. The separator is ';' for names
ending in '.txt' (any case), else ','. The date column is the first whose
lower-cased name contains 'date'; the value column the first whose name
contains an energy word. Byte-order marks and zero-width characters are
removed from every line before anything else; empty lines are skipped.

Per-file facts (header, detected columns, counts) are aggregated into one row
per file and joined back to the lines on ``file_id``; a file with many lines
is split across tasks by adaptive skew handling rather than gathered whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import parse_decimal, strip_space
from gridlens.operators.ranking import row_number_within
from gridlens.session import materialize

# Characters removed from lines and headers: byte-order mark and zero-width
# space, non-joiner and joiner.
INVISIBLE = "[\ufeff\u200b\u200c\u200d]"
# Substrings that mark a value column, in order of the header's columns.
VALUE_WORDS = ["consommation", "power", "energy", "conso", "kwh", "kw", "total_active_pow"]
DATE_WORD = "date"
# Whole names of value columns in meter exports with day-first dates.
EXPORT_VALUE_NAMES = ["total_active_pow", "global_active_power", "power", "consommation"]
# First day given to the data lines of a file without a date column.
SYNTHETIC_START = dt.date(2023, 1, 1)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded files on disk as one row per text line, like the ``upload_lines`` table.

    Large files are read in pieces by several tasks. A line's number is its place
    in its piece plus the lines of the file's earlier pieces, of which there is one
    small row each. ``file_id`` is a stable hash of the path and ``uploaded_at``
    the file's modification time. The lines are stored once, so that a repeated task cannot
    number them differently.
    """
    # A task reads the lines of a piece one after the other, so their ids rise by one.
    read = materialize(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("piece"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (read.groupBy("file_name", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("file_name", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return read.join(pieces, ["file_name", "piece"]).select(
        F.abs(F.xxhash64("file_name")).alias("file_id"), "file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_no"),
        "line", "uploaded_at")


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Lines with invisible characters removed, empty ones dropped, plus the separator."""
    sep = F.when(F.lower(F.col("file_name")).endswith(".txt"), F.lit(";")).otherwise(F.lit(","))
    return (lines.withColumn("text", F.regexp_replace("line", INVISIBLE, ""))
                 .where(F.col("text") != "")
                 .withColumn("sep", sep))


def _split(text: Column, sep: Column) -> Column:
    return F.split(text, F.when(sep == ";", F.lit(";")).otherwise(F.lit(",")), -1)


def _first_index(arr: Column, pred) -> Column:
    """1-based position of the first element matching ``pred``, 0 when none."""
    return F.array_position(F.transform(arr, pred), True)


def file_headers(clean: DataFrame) -> DataFrame:
    """One row per file: name, separator, header cells and detected column positions."""
    h = (clean.groupBy("file_id")
              .agg(F.first("file_name").alias("file_name"), F.first("sep").alias("sep"),
                   F.min_by("text", "line_no").alias("header"), F.min("line_no").alias("header_line"),
                   F.count(F.lit(1)).alias("_lines")))
    names = _split(F.col("header"), F.col("sep"))
    value_re = "|".join(VALUE_WORDS)
    return (h.withColumn("names", names)
             .withColumn("date_idx", _first_index(F.col("names"), lambda x: F.lower(x).contains(DATE_WORD)))
             .withColumn("value_idx", _first_index(F.col("names"), lambda x: F.lower(x).rlike(value_re)))
             .withColumn("data_lines", (F.col("_lines") - 1).cast("bigint"))
             .drop("_lines"))


def _ts(year, month, day, hour=None, minute=None, sec=None) -> Column:
    z = F.lit(0)
    return F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                    (hour if hour is not None else z).cast("int"),
                                    (minute if minute is not None else z).cast("int"),
                                    (sec if sec is not None else z).cast("decimal(10,6)"))


def parse_upload_date(cell: Column) -> Column:
    """yyyy-mm-dd, yyyy-mm-dd HH:MM[:SS] or dd/mm/yyyy as a zone-less timestamp, else null."""
    c = strip_space(cell)
    iso = r"^(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):([0-5]\d)(:([0-5]\d))?)?\z"
    dmy = r"^(\d{2})/(\d{2})/(\d{4})\z"
    g = lambda p, i: F.regexp_extract(c, p, i)
    has_time = g(iso, 4) != ""
    has_sec = g(iso, 7) != ""
    zero = F.lit("0")
    iso_ts = _ts(g(iso, 1), g(iso, 2), g(iso, 3),
                 F.when(has_time, g(iso, 5)).otherwise(zero), F.when(has_time, g(iso, 6)).otherwise(zero),
                 F.when(has_sec, g(iso, 8)).otherwise(zero))
    dmy_ts = _ts(g(dmy, 3), g(dmy, 2), g(dmy, 1))
    return F.when(c.rlike(iso), iso_ts).when(c.rlike(dmy), dmy_ts)


def _cell(cells: Column, idx: Column) -> Column:
    return F.when(idx > 0, F.try_element_at(cells, idx.cast("int")))


def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data lines with parsed cells, per-file headers), both stored, as every job reads them several times."""
    clean = cleaned_lines(lines)
    heads = materialize(file_headers(clean))
    data = (clean.join(heads.select("file_id", "header_line", "date_idx", "value_idx"), "file_id")
                 .where(F.col("line_no") > F.col("header_line")))
    cells = _split(F.col("text"), F.col("sep"))
    data = (data.withColumn("_cells", cells)
                .withColumn("date_cell", _cell(F.col("_cells"), F.col("date_idx")))
                .withColumn("value_cell", _cell(F.col("_cells"), F.col("value_idx")))
                .withColumn("parsed_ts", parse_upload_date(F.col("date_cell")))
                .withColumn("kwh", parse_decimal(F.col("value_cell")))
                .select("file_id", "line_no", "date_idx", "parsed_ts", "kwh"))
    return materialize(data), heads


def upload_status(lines: DataFrame) -> DataFrame:
    """One status row per file: detected columns, acceptance and counts."""
    return _status(*parsed_lines(lines))


def _status(data: DataFrame, heads: DataFrame) -> DataFrame:
    counts = (data.groupBy("file_id")
                  .agg(F.count_if((F.col("date_idx") > 0) & F.col("parsed_ts").isNull()).alias("_bad_dates"),
                       F.count_if(F.col("kwh").isNotNull()).alias("_good_values")))
    j = heads.join(counts, "file_id", "left")
    name_at = lambda idx: F.when(F.col(idx) > 0, F.try_element_at("names", F.col(idx).cast("int")))
    status = (F.when(F.col("value_idx") == 0, F.lit("no_value_column"))
               .when(F.coalesce(F.col("_bad_dates"), F.lit(0)) > 0, F.lit("bad_date"))
               .otherwise(F.lit("ok")))
    return j.select("file_id", "file_name", F.col("sep").alias("separator"),
                    name_at("date_idx").alias("date_column"), name_at("value_idx").alias("value_column"),
                    status.alias("status"), "data_lines",
                    F.when(status == "ok", F.coalesce(F.col("_good_values"), F.lit(0)))
                     .otherwise(F.lit(0)).cast("bigint").alias("rows_kept"))


def upload_readings(lines: DataFrame) -> DataFrame:
    """Readings of accepted files: ``file_id, line_no, ts, kwh``.

    Files without a date column number their data lines from 2023-01-01, one
    day per line, before invalid values are dropped; the numbering spreads a
    large file over several tasks.
    """
    return readings_and_status(lines)[0]


def readings_and_status(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``upload_readings`` and ``upload_status`` of lines that are parsed once for both."""
    data, heads = parsed_lines(lines)
    status = _status(data, heads)
    ok = status.where(F.col("status") == "ok").select("file_id")
    accepted = data.join(ok, "file_id", "left_semi")
    dated = accepted.where(F.col("date_idx") > 0).withColumn("ts", F.col("parsed_ts"))
    undated = row_number_within(accepted.where(F.col("date_idx") == 0), "file_id",
                                F.floor(F.col("line_no") / 10_000), [F.col("line_no")], "_k")
    undated = undated.withColumn(
        "ts", F.to_timestamp_ntz(F.date_add(F.lit(SYNTHETIC_START), (F.col("_k") - 1).cast("int"))))
    cols = ["file_id", "line_no", "ts", "kwh"]
    readings = dated.select(*cols).unionByName(undated.select(*cols)).where(F.col("kwh").isNotNull())
    return readings, status


def select_named_series(lines: DataFrame, date_name: str = "date", value_name: str = "total_active_pow") -> DataFrame:
    """Rows of files whose header names both columns exactly, ordered by date.

    A file with any unparseable date cell gives no rows. ``value_text`` is the
    value cell unchanged.
    """
    clean = cleaned_lines(lines)
    heads = file_headers(clean)
    lowered = F.transform("names", lambda x: F.lower(x))
    heads = (heads.withColumn("di", F.array_position(lowered, date_name))
                  .withColumn("vi", F.array_position(lowered, value_name))
                  .where((F.col("di") > 0) & (F.col("vi") > 0)))
    data = (clean.join(heads.select("file_id", "header_line", "di", "vi"), "file_id")
                 .where(F.col("line_no") > F.col("header_line")))
    cells = _split(F.col("text"), F.col("sep"))
    data = (data.withColumn("_c", cells)
                .withColumn("date", parse_upload_date(_cell(F.col("_c"), F.col("di"))))
                .withColumn("value_text", _cell(F.col("_c"), F.col("vi"))))
    bad = data.where(F.col("date").isNull()).select("file_id").distinct()
    good = data.join(bad, "file_id", "left_anti")
    ranked = row_number_within(good, "file_id", F.to_date("date"), [F.col("date"), F.col("line_no")], "position")
    return ranked.select("file_id", F.col("position").cast("int"), "line_no", "date", "value_text")


def dayfirst_headers(clean: DataFrame) -> DataFrame:
    """One row per file: positions of its date, time and value columns, found by their whole names.

    ``status`` is 'no_date_column' or 'no_value_column' for files that lack one, else 'ok'.
    """
    heads = file_headers(clean)
    lowered = F.transform("names", lambda x: F.lower(x))
    heads = (heads.withColumn("di", F.array_position(lowered, "date"))
                  .withColumn("ti", F.array_position(lowered, "time"))
                  .withColumn("vi", _first_index(lowered, lambda x: strip_space(x).isin(EXPORT_VALUE_NAMES))))
    status = (F.when(F.col("di") == 0, F.lit("no_date_column"))
               .when(F.col("vi") == 0, F.lit("no_value_column")).otherwise(F.lit("ok")))
    return heads.select("file_id", "file_name", "header_line", "di", "ti", "vi", status.alias("status"))


def dayfirst_timestamp(date_cell: Column, time_cell: Column, has_time: Column) -> Column:
    """Day-first or ISO date with the time column's time, or with the date cell's own where there is none."""
    day, time = strip_space(date_cell), strip_space(time_cell)
    stamp = F.when(~has_time, day).when((day != "") & (time != ""), F.concat(day, F.lit(" "), time))
    return parse_upload_date(F.regexp_replace(stamp, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1"))


def dayfirst_readings(lines: DataFrame) -> DataFrame:
    """Readings of meter exports with day-first dates: ``file_id, line_no, ts, kwh``.

    A line whose date, time or value is missing or invalid is dropped; the rest of its file stays.
    """
    clean = cleaned_lines(lines)
    heads = dayfirst_headers(clean).where(F.col("status") == "ok").drop("file_name", "status")
    cells = _split(F.col("text"), F.col("sep"))
    data = (clean.join(heads, "file_id").where(F.col("line_no") > F.col("header_line")).withColumn("_c", cells))
    ts = dayfirst_timestamp(_cell(F.col("_c"), F.col("di")), _cell(F.col("_c"), F.col("ti")), F.col("ti") > 0)
    return (data.select("file_id", "line_no", ts.alias("ts"),
                        parse_decimal(_cell(F.col("_c"), F.col("vi"))).alias("kwh"))
                .where(F.col("ts").isNotNull() & F.col("kwh").isNotNull()))
