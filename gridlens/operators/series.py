"""Window operators over per-meter series.

Every frame counts rows, not days: gaps in the calendar are not filled. The
windows partition by the series key; on the daily series a key has at most
one row per calendar day, so a window group stays small however many raw
readings a meter sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "meter_id"
ORDER = "date"
VALUE = "kwh"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _orders(order) -> list:
    return [order] if isinstance(order, (str, Column)) else list(order)


def ordered(key=KEY, order=ORDER):
    """Window over the key ordered by ``order``."""
    return Window.partitionBy(*_keys(key)).orderBy(*_orders(order))


def reverse_ordered(key=KEY, order=ORDER):
    """Window over the key ordered by ``order`` descending."""
    cols = [F.col(o).desc() if isinstance(o, str) else o.desc() for o in _orders(order)]
    return Window.partitionBy(*_keys(key)).orderBy(*cols)


def whole(key=KEY):
    """Window over all rows of the key."""
    return Window.partitionBy(*_keys(key))


def trailing_mean(value: Column, n: int, key=KEY, order=ORDER) -> Column:
    """Mean of this row and the n - 1 before it; null until n rows exist."""
    w = ordered(key, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.lit(1)).over(w) == n, F.avg(value).over(w))


def rolling_mean(df: DataFrame, sizes=(7, 30), key=KEY, order=ORDER, value=VALUE) -> DataFrame:
    """Add ``mean_<n>`` trailing means for each n in ``sizes``."""
    for n in sizes:
        df = df.withColumn(f"mean_{n}", trailing_mean(F.col(value), n, key, order))
    return df


def lag_diff(df: DataFrame, key=KEY, order=ORDER, value=VALUE) -> DataFrame:
    """Add ``lag_1`` (previous row's value) and ``diff_1`` (value minus it)."""
    lag = F.lag(F.col(value), 1).over(ordered(key, order))
    return df.withColumn("lag_1", lag).withColumn("diff_1", F.col(value) - F.col("lag_1"))


def back_then_forward_fill(col: Column, key=KEY, order=ORDER) -> Column:
    """The value if present, else the next non-null later one, else the previous one.

    Both fills use running frames (one in reverse order), which Spark
    evaluates in one pass; a frame ending at unbounded following would be
    recomputed for every row.
    """
    nxt = F.last(col, ignorenulls=True).over(
        reverse_ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.last(col, ignorenulls=True).over(
        ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.coalesce(nxt, prev)


def smooth_centered(df: DataFrame, key=KEY, order=ORDER, value=VALUE) -> DataFrame:
    """Add ``smoothed``: centred mean of three rows, edges filled from neighbours."""
    w = ordered(key, order).rowsBetween(-1, 1)
    raw = F.when(F.count(F.lit(1)).over(w) == 3, F.avg(F.col(value)).over(w))
    return (df.withColumn("_raw", raw)
              .withColumn("smoothed", back_then_forward_fill(F.col("_raw"), key, order))
              .drop("_raw"))


def minmax_scale(df: DataFrame, key=KEY, value=VALUE, out: str = "scaled",
                 bounds=("min_kwh", "max_kwh")) -> DataFrame:
    """Scale ``value`` to [0, 1] per key, keeping the bounds for inversion.

    A key whose values are all equal maps to 0.
    """
    lo, hi = bounds
    w = whole(key)
    return (df.withColumn(lo, F.min(value).over(w))
              .withColumn(hi, F.max(value).over(w))
              .withColumn(out, F.when(F.col(hi) == F.col(lo), F.lit(0.0))
                          .otherwise((F.col(value) - F.col(lo)) / (F.col(hi) - F.col(lo)))))


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    """Invert ``minmax_scale`` with the stored bounds."""
    return lo + scaled * (hi - lo)


def sliding_sequences(df: DataFrame, size: int = 14, key=KEY, order=ORDER, value=VALUE) -> DataFrame:
    """Rows with at least ``size`` earlier rows, with those values as ``window``.

    ``window`` holds the preceding values oldest first; ``target`` is the
    row's own value.
    """
    w = ordered(key, order).rowsBetween(-size, -1)
    return (df.withColumn("window", F.collect_list(F.col(value).cast("double")).over(w))
              .where(F.size("window") == size)
              .withColumn("target", F.col(value)))


def chronological_split(df: DataFrame, key=KEY, order=ORDER, shares=((4, 5, "train_80"), (9, 10, "train_90"))) -> DataFrame:
    """Add row_no, n and a training flag per share: row_no <= floor(num * n / den)."""
    df = (df.withColumn("row_no", F.row_number().over(ordered(key, order)).cast("bigint"))
            .withColumn("n", F.count(F.lit(1)).over(whole(key))))
    for num, den, name in shares:
        df = df.withColumn(name, F.col("row_no") <= F.floor(F.col("n") * num / den))
    return df


FEATURE_SETS = {
    "short": ["lag_1", "diff_1", "mean_7"],
    "long": ["lag_1", "diff_1", "mean_7", "mean_30"],
}


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_warmup(df: DataFrame, key=KEY, order=ORDER, value=VALUE) -> DataFrame:
    """Rows whose features are complete, once per feature set they complete.

    One pass computes the features; each row is emitted with the names of the
    sets it survives instead of scanning the input once per set.
    """
    f = lag_diff(rolling_mean(df, (7, 30), key, order, value), key, order, value)
    sets = F.array_compact(F.array(*[
        F.when(_all_present(cols), F.lit(name)) for name, cols in FEATURE_SETS.items()]))
    return f.withColumn("feature_set", F.explode(sets))


def horizon_dates(daily: DataFrame, steps: int = 30, key=KEY, order=ORDER) -> DataFrame:
    """The ``steps`` days after each key's last date, numbered 1..steps."""
    last = daily.groupBy(*_keys(key)).agg(F.max(order).alias("_last"))
    return (last.select(*_keys(key), F.posexplode(
                F.sequence(F.date_add("_last", 1), F.date_add("_last", steps))).alias("_pos", order))
                .select(*_keys(key), (F.col("_pos") + 1).cast("int").alias("step"), order))


def latest_rows(df: DataFrame, n: int = 100, key=KEY, order=ORDER, rank: str = "rank") -> DataFrame:
    """Each key's ``n`` most recent rows, ranked 1 = latest.

    The rank filter lets Spark cut each key to ``n`` rows before the shuffle
    (a partial window group limit), so a large key never moves whole.
    """
    return (df.withColumn(rank, F.row_number().over(reverse_ordered(key, order)))
              .where(F.col(rank) <= n))
