"""Near-duplicate texts by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.graph import components
from gridlens.llm.text import small_batches, utf8
from gridlens.session import materialize, ship_package

BITS = 64
HASH_SEED = 42
# Members of one masked bucket that are compared pair by pair; larger buckets
# link through shared one-bit neighbours instead.
PAIRED_BUCKET = 32
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included.

    A bit is set when it is set in over half of the shingles' XXH64 values.
    Fewer words than ``shingle`` count as one shingle; no word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = iter([b" ".join(words)]), 1
    else:
        grams, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        size = min(_HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for _, g in zip(range(size), grams)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                 row_col: str | None = None) -> DataFrame:
    """``doc_id``, the signed 64-bit ``fp`` of each row's whole text and, if named, the row key."""
    key = [row_col] if row_col else []
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values), *batch.columns[2:]],
                                             names=["doc_id", "fp", *key])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col), *(F.col(c).cast("long") for c in key)).mapInArrow(
        run, ", ".join(f"`{c}` long" for c in ["doc_id", "fp", *key]))


def covering_masks(radius: int = 2) -> list[int]:
    """Signed 64-bit masks such that any two values within ``radius`` bits agree under one of them.

    Bit i gets a code of radius + 1 bits, and each non-zero code v gives the
    mask of all bits whose code has an odd overlap with v. The codes of at most
    ``radius`` differing bits cannot span all radius + 1 dimensions, so some v
    has an even overlap with each of them and leaves them out of its mask.
    """
    width = radius + 1
    codes = [1 + i % ((1 << width) - 1) for i in range(BITS)]
    masks = []
    for v in range(1, 1 << width):
        mask = sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def links(nodes: DataFrame, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints two or fewer bits apart.

    ``nodes`` has one row per distinct fingerprint: ``fp`` and its ``node`` id.
    Fingerprints that agree under a covering mask share a bucket. Buckets of up
    to ``paired_bucket`` members are compared directly. In a larger one each
    member is hung on the smallest member among all that reach the same value by
    flipping at most one bit: two fingerprints share such a value exactly when
    they differ in two bits or fewer, and a value is shared by 65 at most. Every
    component stays whole while the links grow only in proportion to the members.
    """
    masked = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("v"))
                                 for i, m in enumerate(covering_masks(2))]))
    members = nodes.select("fp", "node", masked.alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "key"))
    few = shared.where(F.col("n") <= paired_bucket)
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= 2
    pairs = (few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key"))
                                 & (F.col("x.node") > F.col("y.node")) & near)
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    flips = [0] + [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    reach = (shared.where(F.col("n") > paired_bucket).select("fp", "node").distinct()
             .select("node", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])).alias("value")))
    least = reach.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = reach.join(least, "value").where("node > b").select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    row_col: str | None = None) -> DataFrame:
    """Fingerprint and component of every row; fingerprints link at two or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links, the row's own included. Equal texts are
    collapsed to one fingerprint before any comparison. Null and blank texts
    have fingerprint zero and link like any other; repeated rows come back as
    often as they came in; a row with a null id gets a row but gives its id to
    no component. Different texts under one id stay apart; ``row_col`` names a
    stored key that tells such rows apart and is returned too. An empty table
    gives an empty result.
    """
    fps = materialize(fingerprints(docs, id_col, text_col, shingle, row_col))
    # Nodes are numbered in the order of their smallest ids, which several may share.
    nodes = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("id")).sort("id", "fp")
                        .withColumn("node", F.monotonically_increasing_id()))
    roots = components(links(nodes.where("id is not null").select("fp", "node")))
    first = roots.join(nodes.select(F.col("node").alias("root"), F.col("id").alias("first")), "root").select("node", "first")
    named = (nodes.join(first, "node", "left")
             .select("fp", F.coalesce("first", "id").alias("component_id")))
    return (fps.join(named, "fp")
            .select(*([row_col] if row_col else []), "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
