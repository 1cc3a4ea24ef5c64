"""Row features, boosted fits and isolation flags of series of any length.

A series, such as one uploaded file, may hold millions of rows, so none is ever gathered in one
task. Its rows are numbered and cut into blocks; each block sees the few rows before it, and
windows run inside blocks. What a model learns from is summed or sampled first: the boosted
trees need one line per combination of feature bins, whose number has a fixed bound, and the isolation
forest needs a fixed number of sampled rows. The fitted models then go to the blocks.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import calendar
from gridlens.models.boosting import fit_cells
from gridlens.models.isolation import grow_forest
from gridlens.operators.modelling import FIT_FEATURES, SEED, by_key, key_rng
from gridlens.operators.ranking import numbered
from gridlens.session import materialize, ship_package

BLOCK_ROWS = 50_000
BINS = 32        # per feature; with seven weekdays at most 7 * 32^3 combinations
SAMPLE = 256     # rows that a tree of the forest isolates
WARM_UP = 6      # rows before the first one with a whole window


def row_features(df: DataFrame, key: str, order: list[str], value: str, date_col: str,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The columns of ``df`` with weekday, weekend, 7-row mean, lag and difference, without the first 6 rows of each key.

    ``train`` marks the first four fifths of a key's remaining rows, or all where that would be none.
    Also returns ``position`` in the key, ``block`` and the key's ``group_size``. Rows follow ``order``, which must
    break ties; keys must not be null.
    """
    block = lambda position: F.floor(position / block_rows)
    rows = numbered(df, key, [F.col(c) for c in order])
    # The last rows of a block also go to the next one, where they only fill its first windows.
    seen = F.array_distinct(F.array(block(F.col("position")), block(F.col("position") + WARM_UP)))
    w = Window.partitionBy(key, "block").orderBy("position")
    d, left = F.col(date_col), F.col("group_size") - WARM_UP
    share = F.floor(left * 4 / 5)
    return (rows.withColumn("block", F.explode(seen))
            .withColumns({"mean_7": F.avg(value).over(w.rowsBetween(-WARM_UP, 0)), "lag_1": F.lag(value).over(w)})
            .where((F.col("position") >= WARM_UP) & (F.col("block") == block(F.col("position"))))
            .withColumns({"diff_1": F.col(value) - F.col("lag_1"), "weekday": calendar.weekday(d),
                          "is_weekend": calendar.is_weekend(d),
                          "train": (F.col("position") - WARM_UP < share) | (share == 0)}))


def _fitted_trees(rows: DataFrame, key: str, value: str, n_trees: int, depth: int, rate: float) -> DataFrame:
    """Boosted trees per key, pickled: ``key, trees``."""
    features = [F.col(f).cast("double").alias(f) for f in FIT_FEATURES]
    train = rows.where("train").select(key, F.col(value).alias("_y"), *features)
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    edges = train.groupBy(key).agg(*[F.array_sort(F.array_distinct(F.percentile_approx(f, shares))).alias(f"{f}_edges") for f in FIT_FEATURES])
    edges = materialize(edges)
    bin_of = lambda f: F.size(F.filter(f"{f}_edges", lambda t: t < F.col(f))).alias(f"{f}_bin")
    cells = (train.join(edges, key).select(key, "_y", *[bin_of(f) for f in FIT_FEATURES])
             .groupBy(key, *[f"{f}_bin" for f in FIT_FEATURES]).agg(F.sum("_y").alias("total"), F.count("*").alias("weight")))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        names = [f"{f}_bin" for f in FIT_FEATURES]
        pdf = pdf.sort_values(names)
        thresholds = [np.asarray(pdf[f"{f}_edges"].iloc[0]) for f in FIT_FEATURES]
        model = fit_cells(pdf[names].to_numpy(dtype=np.int64), thresholds, pdf["total"].to_numpy(dtype=float),
                          pdf["weight"].to_numpy(dtype=float), n_trees, depth, rate)
        return pd.DataFrame({key: pdf[key].iloc[:1], "trees": [pickle.dumps(model)]})

    kind = rows.schema[key].dataType.simpleString()
    return by_key(cells.join(edges, key), key).groupBy(key).applyInPandas(fit, f"`{key}` {kind}, trees binary")


def _forests(rows: DataFrame, key: str, value: str, n_trees: int, seed: int) -> DataFrame:
    """An isolation forest per key, pickled: ``key, forest``, from the rows with the smallest hashes of their position."""
    w = Window.partitionBy(key).orderBy(F.xxhash64("position", F.lit(seed)), "position")
    sample = (rows.select(key, "position", F.col(value).alias("_y")).withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") <= n_trees * SAMPLE))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values("_r")["_y"].to_numpy(dtype=float)
        forest = grow_forest(values, n_trees, SAMPLE, key_rng(seed, (pdf[key].iloc[0],)))
        return pd.DataFrame({key: pdf[key].iloc[:1], "forest": [pickle.dumps(forest)]})

    kind = rows.schema[key].dataType.simpleString()
    return by_key(sample, key).groupBy(key).applyInPandas(grow, f"`{key}` {kind}, forest binary")


def analyzed(df: DataFrame, key: str, order: list[str], value: str, date_col: str, flag_share: float = 0.05,
             n_trees: int = 100, depth: int = 6, rate: float = 0.3, seed: int = SEED,
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``row_features`` with ``prediction``, ``score`` and ``is_anomaly``.

    The prediction is a boosted fit of the key's training rows, which know the target through lag and difference.
    Flagged are the rows whose isolation score is strictly above the key's exact, interpolated
    (1 - ``flag_share``) percentile.
    """
    ship_package(df.sparkSession)
    rows = materialize(row_features(df, key, order, value, date_col, block_rows))
    models = _fitted_trees(rows, key, value, n_trees, depth, rate).join(_forests(rows, key, value, n_trees, seed), key)
    models = materialize(models).join(rows.select(key, F.col("block").alias("to_block")).distinct(), key)
    features = rows.select(key, "block", "position", F.col(value).alias("_y"), *FIT_FEATURES)

    def score(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        trees, forest = pickle.loads(model["trees"].iloc[0]), pickle.loads(model["forest"].iloc[0])
        return pd.DataFrame({key: pdf[key], "position": pdf["position"],
                             "prediction": trees.predict(pdf[FIT_FEATURES].to_numpy(dtype=float)),
                             "score": forest.scores(pdf["_y"].to_numpy(dtype=float))})

    kind = rows.schema[key].dataType.simpleString()
    scored = materialize(features.groupBy(key, "block").cogroup(models.groupBy(key, "to_block"))
                         .applyInPandas(score, f"`{key}` {kind}, position long, prediction double, score double"))
    limits = scored.groupBy(key).agg(F.percentile("score", F.lit(1.0 - flag_share)).alias("_limit"))
    return (rows.join(scored.join(limits, key), [key, "position"])
            .withColumn("is_anomaly", F.col("score") > F.col("_limit")).drop("_limit"))
