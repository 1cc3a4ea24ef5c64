"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import materialize, ship_package


@dataclass(frozen=True)
class Hashing:
    """Settings of the hash tables.

    One hash assigns a rotated unit vector to the nearest of the signed axes,
    so a table has twice as many buckets as there are dimensions. Once buckets
    would hold more than ``bucket_size`` vectors on average, a second hash over
    ``second_axes`` signed axes splits them, which keeps the work of one probe
    about the same at every table size; ``probes`` then grows with it.
    """

    dims: int
    tables: int = 12
    probes: int = 6
    second_axes: int = 1
    seed: int = 7

    @property
    def padded(self) -> int:
        return 1 << max(1, (self.dims - 1).bit_length())


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal fast Walsh-Hadamard transform of every row (length a power of two)."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def rotations(x: np.ndarray, h: Hashing) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """Per table: the table's number and the signed-axis scores of its one or two hashes."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.pad(unit, ((0, 0), (0, h.padded - x.shape[1])))
    signs = np.random.default_rng(h.seed).choice([-1.0, 1.0], size=(h.tables, 2, 3, h.padded))
    for t in range(h.tables):
        scores = []
        for part in range(1 if h.second_axes == 1 else 2):
            y = unit
            for s in signs[t, part]:
                y = hadamard(y * s)
            y = y[:, : h.second_axes // 2] if part else y
            scores.append(np.concatenate([y, -y], axis=1))
        yield t, scores[0], scores[1] if len(scores) > 1 else None


def probe_codes(x: np.ndarray, h: Hashing, probes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per table, the codes of the ``probes`` most likely buckets of every row, best first."""
    for t, first, second in rotations(x, h):
        loss = np.square(first.max(1, keepdims=True) - first)
        if second is not None:
            other = np.square(second.max(1, keepdims=True) - second)
            loss = (loss[:, :, None] + other[:, None, :]).reshape(len(x), -1)
        yield t, np.argsort(loss, axis=1, kind="stable")[:, :probes]


def _hashed(frame: DataFrame, h: Hashing, probes: int) -> DataFrame:
    """One row per vector, table and probed bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vec"].to_numpy()).astype(np.float64)
                for t, codes in probe_codes(x, h, probes):
                    n = codes.shape[1]
                    yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), n),
                                        "vec": np.repeat(batch["vec"].to_numpy(), n),
                                        "bucket": (t << 32) + codes.ravel().astype(np.int64)})

    return frame.mapInPandas(run, "node long, vec array<double>, bucket long")


def _usable(vec: Column) -> Column:
    """Non-null, no null or non-finite component, not all zero."""
    finite = F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vec, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vec_col: str = "embedding",
            tables: int = 12, probes: int = 6, met: int = 512,
            bucket_size: int = 4096, block: int = 4096) -> DataFrame:
    """The ``k`` rows of largest inner product found for every row that ``is_query`` picks.

    Vectors are hashed by direction into ``tables`` tables; a query looks into
    its ``probes`` most likely buckets of each, or as many as should hold ``met``
    vectors if that is more, and ranks what lies there by the exact inner product
    in double precision. Equal vectors are hashed once and
    stand for their ``k`` + 1 smallest ids, all that a result can need, so large
    groups of copies cost nothing. A query that finds too few distinct vectors this way is
    compared with all of them, in blocks. Buckets beyond ``block`` vectors are cut into
    blocks that are searched apart.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a row is never its own neighbour. Fewer than ``k`` other
    rows give fewer results. Vectors that are null, all zero or hold a null or
    non-finite component take no part, nor do those whose length differs from
    the commonest one. Rows that repeat an id and its vector count once. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vec = F.transform(F.col(vec_col), lambda v: v.cast("double") + F.lit(0.0))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vec.alias("vec"),
                           F.coalesce(is_query, F.lit(False)).alias("q"))
            .where(F.col("vec_id").isNotNull() & _usable(F.col("vec")))
            .groupBy("vec", "vec_id").agg(F.max("q").alias("q")))
    rows = materialize(rows)
    size = rows.groupBy(F.size("vec").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = size["d"]
    rows = rows.where(F.size("vec") == dims)

    by_id = Window.partitionBy("vec").orderBy("vec_id")
    stand_ins = (rows.select("vec", "vec_id").withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1)
                 .groupBy("vec").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    stand_ins = materialize(stand_ins)
    total = stand_ins.count()  # what buckets hold: copies are hashed once
    split = total / (2 * Hashing(dims).padded * bucket_size)
    second = 1 if split <= 1 else min(2 * Hashing(dims).padded, 1 << int(np.ceil(np.log2(2 * split))))
    h = Hashing(dims, tables, probes, second)
    asked = materialize(rows.where("q").join(stand_ins.select("vec", "node"), "vec").select("vec_id", "node", "vec"))
    queries = asked.groupBy("node").agg(F.first("vec").alias("vec"))

    stored = _hashed(stand_ins.select("node", "vec"), h, 1)
    buckets = 2 * h.padded * second
    probed = _hashed(queries, h, min(buckets, max(probes * max(1, second // 2), -(-met * buckets // total))))
    entries = materialize(stored.withColumn("asks", F.lit(False)).unionByName(probed.withColumn("asks", F.lit(True))))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ask, have = group[group["asks"]], group[~group["asks"]]
        if not len(ask) or not len(have):
            return pd.DataFrame({"ask": [], "node": [], "score": []})
        have = have.sort_values("node")
        scores = np.stack(ask["vec"].to_numpy()) @ np.stack(have["vec"].to_numpy()).T
        best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        return pd.DataFrame({"ask": np.repeat(ask["node"].to_numpy(), best.shape[1]),
                             "node": have["node"].to_numpy()[best.ravel()],
                             "score": np.take_along_axis(scores, best, 1).ravel()})

    def ranked(entries: DataFrame) -> DataFrame:
        """The best vectors of every bucket for each query that looks into it, found block by block."""
        sizes = entries.groupBy("bucket").agg(
            F.ceil(F.count_if(~F.col("asks")) / block).cast("int").alias("stored"),
            F.ceil(F.count_if("asks") / block).cast("int").alias("asked")).where("stored > 0 and asked > 0")
        own = F.when(F.col("asks"), F.col("asked")).otherwise(F.col("stored"))
        other = F.when(F.col("asks"), F.col("stored")).otherwise(F.col("asked"))
        blocks = (entries.join(sizes, "bucket")
                  .withColumn("mine", F.pmod(F.xxhash64("node"), own).cast("int"))
                  .withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
                  .select("bucket", "asks", "node", "vec",
                          F.when(F.col("asks"), F.col("theirs")).otherwise(F.col("mine")).alias("part"),
                          F.when(F.col("asks"), F.col("mine")).otherwise(F.col("theirs")).alias("ask_part")))
        return blocks.groupBy("bucket", "part", "ask_part").applyInPandas(search, "ask long, node long, score double")

    found = materialize(ranked(entries).groupBy("ask", "node").agg(F.max("score").alias("score")))
    # Queries whose buckets held too few vectors, such as outliers beside one dense cluster, see all of them.
    met = found.groupBy("ask").agg(F.count("*").alias("n"))
    enough = min(k + 1, total)
    short = queries.join(met.where(F.col("n") >= enough), F.col("node") == F.col("ask"), "left_anti")
    everywhere = lambda vectors, asks: vectors.select("node", "vec", F.lit(-1).cast("long").alias("bucket"), F.lit(asks).alias("asks"))
    rest = ranked(materialize(everywhere(stand_ins, False).unionByName(everywhere(short, True))))
    found = found.unionByName(rest).groupBy("ask", "node").agg(F.max("score").alias("score"))
    best = Window.partitionBy("ask").orderBy(F.desc("score"), "node")
    near = (found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
            .join(stand_ins.select("node", "ids"), "node")
            .select("ask", "score", F.explode("ids").alias("vec_id")))
    by_score = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    lists = (near.withColumn("r", F.row_number().over(by_score)).where(F.col("r") <= k + 1)
             .groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("r", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("ask")).join(lists, "ask")
            .select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))
