"""Versioned tables: what readers see, what a change rewrites, packing and dropping."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlens.plans import forecast_tables as FT
from gridlens.plans import storage as ST
from gridlens.sources.stored import ChangedMeanwhile, StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table")


def months(spark, n=90, first=0):
    return spark.range(first, first + n).withColumn("month", F.make_date(F.lit(2024), (F.col("id") % 3 + 1).cast("int"), F.lit(1)))


def data_files(path) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_readers_see_the_old_or_the_new_table(spark, table):
    table.replace(months(spark), ["month"])
    reader = table.read()
    with pytest.raises(Exception):
        table.replace(months(spark).select(F.raise_error(F.lit("stopped half way")).cast("int").alias("id")))
    assert table.read().count() == 90
    table.replace(table.read().where("id < 10").withColumn("more", F.lit("x")))
    assert reader.count() == 90 and table.read().count() == 10 and table.read().columns == ["id", "month", "more"]


def test_two_writers_at_once(spark, table):
    table.append(months(spark))
    mine = table._version()
    table.append(months(spark))
    with pytest.raises(ChangedMeanwhile):
        table._publish(mine, folders=[])
    assert table.read().count() == 180


def test_a_repeated_batch_counts_once(spark, table):
    for batch in (0, 1, 1, 0):
        table.append(months(spark, 3, first=10 * batch), ["month"], batch=batch)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 11, 12]
    assert table.holds_batch(1) and not table.holds_batch(2) and table.read(1).count() == 3


def test_packing_joins_files_and_then_rests(spark, table):
    for i in range(3):
        table.append(months(spark, first=i * 90).repartition(4), ["month"])
    before = sorted(table.read().collect())
    assert all(f["files"] == 3 for f in table.files().values())
    assert len(table.pack()) == 3 and table.pack() == []
    assert all(f["files"] == 1 for f in table.files().values()) and sorted(table.read().collect()) == before
    table.append(months(spark, 1), ["month"])
    others = data_files(f"{table.path}/data")
    assert table.pack() == ["month=2024-01-01"] and len(data_files(f"{table.path}/data") - others) == 1


def test_a_task_packs_one_file(spark, table):
    days = spark.range(600).withColumn("day", (F.col("id") % 20).cast("int"))
    for _ in range(2):
        table.append(days, ["day"])
    others = data_files(f"{table.path}/data")
    assert len(table.pack()) == 20 and table.read().count() == 1200
    tasks = [os.path.basename(f).split("-")[1] for f in data_files(f"{table.path}/data") - others]
    assert len(tasks) == len(set(tasks)) == 20


def test_large_partitions_are_packed_into_several_files(spark, table):
    for i in range(6):
        table.append(spark.range(i * 5000, i * 5000 + 5000).repartition(2))
    table.pack(target_bytes=table.files()[""]["bytes"] // 3)
    assert 2 <= table.files()[""]["files"] <= 4 and table.read().distinct().count() == 30000
    assert table.pack(target_bytes=table.files()[""]["bytes"] // 3) == []


def test_partitions_named_by_null_and_odd_text(spark, table):
    rows = [(1, None), (2, "a/b=c d%"), (3, "x")]
    table.replace(spark.createDataFrame(rows, "id int, name string"), ["name"])
    table.replace_partitions(spark.createDataFrame([(9, "a/b=c d%")], "id int, name string"),
                             spark.createDataFrame([(None,), ("a/b=c d%",)], "name string"))
    assert sorted(map(tuple, table.read().collect())) == [(3, "x"), (9, "a/b=c d%")]
    with pytest.raises(ValueError):
        table.replace_partitions(spark.createDataFrame([(9, "x")], "id int, name string"), spark.createDataFrame([("y",)], "name string"))


def test_a_dropped_table_is_gone_and_its_name_free(spark, table):
    table.drop()
    table.append(months(spark), ["month"])
    table.drop()
    assert not table.exists() and not data_files(table.path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.createDataFrame([("new",)], "other string"))
    assert [tuple(r) for r in table.read().collect()] == [("new",)]


def test_publishing_leaves_other_months_alone(spark, odd_dir, tmp_path):
    published = spark.read.parquet(f"{odd_dir}/published_forecasts.parquet")
    forecasts = FT.forecast_rows(spark, odd_dir)
    last = forecasts.where("source = 'XGBoost'").agg(F.max("date")).first()[0]
    recent = forecasts.where(F.col("date") > F.lit(last) - F.expr("interval 30 days"))
    ST.store_published(published, f"{tmp_path}/published")
    table = StoredTable(spark, f"{tmp_path}/published")
    before = {f["partition"]: f["folder"] for f in table._version().folders}
    ST.publish_forecasts(spark, table.path, recent, f"{tmp_path}/batches")
    after = {f["partition"]: f["folder"] for f in table._version().folders}
    changed = {p for p in before if after.get(p) != before[p]}
    assert len(changed) <= 2 < len(before)
