"""Mixing sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import WORD_PATTERN, word_count
from gridlens.session import materialize, ship_package

_MASK = (1 << 64) - 1


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    """A fixed pseudorandom function of 64-bit integers."""
    x = (x.astype(np.uint64) + np.uint64(key & _MASK)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1, evaluated at ``index`` alone.

    A four-round Feistel network permutes the next even power of two; values
    that fall outside are sent through again until they fall inside.
    """
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = np.asarray(index, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for r in range(4):
            left, right = right, left ^ (_scramble(right, key * 4 + r) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, limit: float) -> np.ndarray:
    """Words wanted of each source: ``share`` of all sizes dealt by weight, none above ``limit`` times its size.

    What a source cannot take is dealt again by weight among the others.
    """
    caps, total = limit * sizes.astype(float), share * float(sizes.sum())
    out, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        fair = (total - out[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (fair > caps)
        if not over.any():
            out[open_] = fair[open_]
            break
        out[over] = caps[over]
        open_ &= ~over
    return out


def _plan(sources: pd.DataFrame, weights: Sequence[float], share: float, limit: float, block: int,
          shards: int, seed: int) -> pd.DataFrame:
    """Per source and shard: how many of the source's slots the shard takes and the first one's number.

    Shards draw their slots together: the counts of one shard are a multinomial
    draw without replacement from the slots that are left, so that over all
    shards every source meets its target exactly.
    """
    sources = sources.sort_values("source", na_position="last", key=lambda s: s.map(
        lambda x: None if x is None else x.encode("utf-32-be", "surrogatepass"))).reset_index(drop=True)
    size = sources["source_size"].to_numpy(np.int64)
    sources["target"] = targets(size, np.resize(np.asarray(weights, float), len(size)), share, limit)
    words = np.rint(sources["target"].to_numpy()).astype(np.int64)
    passes, rest = words // np.maximum(size, 1), words % np.maximum(size, 1)
    sources["take"], sources["blocks"] = words, -(-size // block)
    # One slot more than the rest needs, as it may draw the source's last, shorter block.
    blocks = sources["blocks"].to_numpy()
    slots = passes * blocks + np.where(rest > 0, np.minimum(blocks, -(-rest // block) + 1), 0)
    left, rng = slots.copy(), np.random.default_rng(seed)
    rows = []
    for shard in range(shards):
        count = int(left.sum()) // (shards - shard)
        drawn = rng.multivariate_hypergeometric(left, count, method="marginals") if count else np.zeros_like(left)
        rows.append(pd.DataFrame({"shard": shard, "first": slots - left, "slots": drawn, "place": np.arange(len(left))}))
        left = left - drawn
    plan = pd.concat(rows).merge(sources.reset_index(names="place"), on="place")
    return plan[(plan["slots"] > 0) | (plan["shard"] == 0)]


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: float = 2.0,
        block: int = 256, shards: int = 64, seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Draw a mixture of ``share`` times all words, dealt over the sources by weight.

    The texts of a source are laid end to end and cut into blocks of ``block``
    words. Its slots in the output shards are numbered, and a pseudorandom
    permutation of the block numbers, another for every pass over the source,
    says which block fills which slot. A last partial pass ends inside a block,
    so each source's words come to its rounded target. Sources take the weights
    in turn, in code-point order, null last; the driver holds one row per source
    and shard, whatever the number of texts.

    Returns two tables. The first has one row per text: ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target`` and ``taken``, words taken with
    repeats. The second has one row per stretch of a text in a slot: ``shard``,
    ``slot``, ``pass``, ``doc_id``, ``start`` and ``stop`` (word positions), and
    ``row``, the text's value in ``row_col``, if that names a stored row key. Equal
    inputs and seeds give equal mixtures: texts are laid out by id, equal ids by
    text. A null text has size zero; an empty table gives two empty tables.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A text's place in its source: bucket totals first, then running sums inside small buckets.
    sized = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("h"),
                                    (F.col(row_col).cast("long") if row_col else F.monotonically_increasing_id()).alias("row"))
                        .withColumn("bucket", F.floor(F.coalesce("doc_id", F.lit(0)) / 4096)))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    if not len(sources):
        return (spark.createDataFrame([], "doc_id long, source string, size long, source_size long, target double, taken long"),
                spark.createDataFrame([], "shard int, slot long, pass int, doc_id long, start long, stop long"
                                          + (", row long" if row_col else "")))
    plan = _plan(sources, weights, share, limit, block, shards, seed)
    known = spark.createDataFrame(plan.drop_duplicates("place")[
        ["place", "source", "source_size", "target", "take", "blocks"]].astype({"source": object}),
        "place long, source string, source_size long, target double, take long, blocks long")

    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    running = "sum({}) over (partition by {} order by {} rows between unbounded preceding and 1 preceding)"
    offsets = buckets.withColumn("offset", F.coalesce(F.expr(running.format("words", "source", "bucket")), F.lit(0)))
    inside = F.coalesce(F.expr(running.format("size", "source, bucket", "doc_id, h")), F.lit(0))
    placed = (sized.withColumn("inside", inside).alias("d")
              .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source"))
                    & (F.col("d.bucket") == F.col("o.bucket")))
              .join(F.broadcast(known).alias("k"), F.col("d.source").eqNullSafe(F.col("k.source")))
              .select("row", "doc_id", F.col("d.source").alias("source"), "size", "h", "place", "source_size", "target",
                      (F.col("offset") + F.col("inside")).alias("begin")))
    placed = materialize(placed)
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(begin div {block}, (begin + size - 1) div {block})")))
              .select("row", "doc_id", "h", "place", "block",
                      F.greatest(F.col("begin"), F.col("block") * block).alias("from"),
                      F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block).alias("to"), "begin"))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The block of every slot; long runs of slots are cut so that memory stays bounded."""
        for batch in batches:
            for r in batch.itertuples():
                for low in range(r.first, r.first + r.slots, 65536):
                    slot = np.arange(low, min(low + 65536, r.first + r.slots))
                    turn = slot // r.blocks
                    number = np.empty(len(slot), np.int64)
                    for t in np.unique(turn):
                        here = turn == t
                        number[here] = permute(slot[here] % r.blocks, r.blocks, seed * 1_000_003 + r.place * 101 + int(t))
                    yield pd.DataFrame({"shard": r.shard, "place": r.place, "slot": slot, "pass": turn, "block": number})

    runs = spark.createDataFrame(plan[plan["slots"] > 0][["shard", "place", "first", "slots", "blocks"]],
                                 "shard int, place long, first long, slots long, blocks long")
    slots = runs.repartition(shards, "place", "shard").mapInPandas(
        fill, "shard int, place long, slot long, pass int, block long")
    # The words of the last partial pass that lie before a slot follow from the
    # slots before it; only the source's last, shorter block needs its own place.
    tail = F.expr(f"source_size - (blocks - 1) * {block}")
    slots = slots.join(F.broadcast(known.select("place", "source_size", "take", "blocks")), "place")
    short = slots.where("block = blocks - 1").select("place", "pass", F.col("slot").alias("short_slot"))
    slots = (slots.join(F.broadcast(short), ["place", "pass"], "left")
             .withColumn("before", F.col("slot") * block
                         - (F.col("pass") + F.when(F.col("short_slot") < F.col("slot"), 1).otherwise(0)) * (block - tail))
             .withColumn("room", F.least(F.lit(block), F.col("take") - F.col("before")))
             .where("room > 0").select("shard", "place", "slot", "pass", "block", "room"))
    spans = (pieces.join(slots, ["place", "block"])
             .withColumn("to", F.least("to", F.col("block") * block + F.col("room"))).where("to > `from`")
             .select("row", "shard", "slot", "pass", "doc_id", "h", (F.col("from") - F.col("begin")).alias("start"),
                     (F.col("to") - F.col("begin")).alias("stop")))
    spans = materialize(spans)
    taken = spans.groupBy("row").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    per_doc = (placed.join(taken, "row", "left")
               .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return per_doc, spans.drop("h") if row_col else spans.drop("row", "h")


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The stretches of ``text`` between word positions; the whole text where they cover it."""
    words = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    joined: list[list[int]] = []
    for start, stop in spans:
        start, stop = min(start, len(words)), min(stop, len(words))
        if start == stop:
            continue
        if joined and joined[-1][1] == start:
            joined[-1][1] = stop
        else:
            joined.append([start, stop])
    if joined == [[0, len(words)]]:
        return text
    return "\n".join(text[words[a][0]:words[b - 1][1]] for a, b in joined)


def mixed_texts(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """The mixture as texts: one row per text and pass over its source, with the columns of ``docs``.

    ``spans`` is the second table of ``mix``. A text taken whole is unchanged;
    of others the taken stretches remain, in order, one per line. Texts that
    the mixture does not take have no row. Columns may have any name. Where ids are null or repeat, name the
    ``row_col`` that ``mix`` was given: without it rows are found by their ids.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, [(s["start"], s["stop"]) for s in p]) for t, p in zip(text, spans)])

    taken = (spans.groupBy(F.col("row" if row_col else "doc_id").alias("id"), "pass")
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    # The columns of ``docs`` travel as one, so that none can clash with those of the spans.
    whole = docs.select(docs[row_col or id_col].alias("id"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    joined = whole.join(taken, "id")
    return joined.select(*[(cut(F.col("doc")[c], "spans") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
