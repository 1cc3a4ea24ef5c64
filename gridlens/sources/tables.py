"""Reading the Parquet tables that jobs are given. Tables that jobs write are in ``stored``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """The Parquet folder of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, where: dict | Column | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Read a table with an optional equality filter and projection.

    Both reach the Parquet scan: the filter as pushed predicates, the
    projection as the read schema.
    """
    df = spark.read.parquet(path)
    if isinstance(where, dict):
        for name, value in where.items():
            df = df.where(F.col(name).isNull() if value is None else F.col(name) == F.lit(value))
    elif where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when two rows share ``keys``; a partial aggregate, not a collect."""
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"duplicate key {keys}: {dupes[0].asDict()}")
