"""Placement in the weighted tree: shares, limited movement, gapless slots. All texts are made up for the tests."""

from __future__ import annotations

import zlib
from dataclasses import replace

from pyspark.sql import functions as F

from gridlens.llm import jobs, sharding


def places(spark, shards, n=6000):
    rows = spark.range(n).withColumn("shard", F.lit("clash"))
    return {r.id: r.shard for r in sharding.place(rows, shards, F.col("id")).collect()}


def test_shares_follow_the_weights(spark):
    shards = [replace(s, weight=w) for s, w in zip(sharding.even_shards(6), (1, 2, 3, 0, 4, 2))]
    got = list(places(spark, shards).values())
    for s in shards:
        assert abs(got.count(s.number) - 6000 * s.weight / 12) < 200 * (s.weight > 0) + 1


def test_a_changed_weight_moves_rows_only_into_its_subtrees(spark):
    shards = sharding.even_shards(12)
    before, after = places(spark, shards), places(spark, [*shards[:5], replace(shards[5], weight=3.0), *shards[6:]])
    region, rack = {s.number: s.region for s in shards}, {s.number: s.rack for s in shards}
    moved = {(before[i], after[i]) for i in before if before[i] != after[i]}
    assert moved and all(region[new] == region[5] for _, new in moved)
    assert all(rack[new] == rack[5] for old, new in moved if region[old] == region[5])
    assert all(new == 5 for old, new in moved if rack[old] == rack[5])


def test_documents_get_gapless_slots_and_a_new_shard_only_gains(spark, tmp_path):
    texts = [None, "", "Äé", "a b"]
    rows = [(i, texts[i % 4]) for i in range(500)] + [(7, "again")] * 300 + [(None, f"text {i}") for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.sharded_texts(spark, str(tmp_path)).collect()
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots and slots == list(range(len(slots)))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {16}
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert len({r.shard for r in got if r.doc_id is None}) > 5
    again = jobs.sharded_texts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.sharded_texts(spark, str(tmp_path)).count() == 0
