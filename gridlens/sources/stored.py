"""Tables kept as versions, so that readers never meet a half-written change.

A table is a folder with ``data/stored_load=<name>/...`` (Parquet, written once and never
changed) and ``versions/<number>`` (small JSON files that name the partition folders
a version consists of). A change writes new files beside the old ones and then
publishes the next version with one rename. Until then readers see the old rows, from
then on the new ones, and a failed job leaves the table as it was.

Only folders that a change touches are listed anew: appending adds folders, replacing
or packing some partitions leaves the files of all others alone.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKED_BYTES = 128 << 20
LOAD = "stored_load"


class ChangedMeanwhile(RuntimeError):
    """Another job published a version first; nothing of this change is visible."""


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    by: list[str] = field(default_factory=list)
    folders: list[dict] = field(default_factory=list)  # partition, folder, files, bytes, batch, packed
    batch: int = -1  # the last numbered batch it holds


def _partition(by: list[str]) -> Column:
    """The name of a row's partition, such as ``month=2024-01-01``."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), value(c)) for c in by])


class StoredTable:
    """A versioned table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: list[str] = []

    def _at(self, below: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{below}" if below else self.path)

    def _version(self) -> _Version:
        where = self._at("versions")
        if not self._fs.exists(where):
            return _Version()
        names = [s.getPath().getName() for s in self._fs.listStatus(where)]
        last = max((n for n in names if n.isdigit()), default=None)
        if last is None:
            return _Version()
        stream = self._fs.open(self._at(f"versions/{last}"))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return _Version(**json.loads(text))

    def _publish(self, old: _Version, **changes) -> None:
        new = {**vars(old), **changes, "number": old.number + 1}
        draft = self._at(f"versions/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(new).encode()))
        finally:
            out.close()
        target = self._at(f"versions/{new['number']:010d}")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            self._fs.delete(draft, False)
            raise ChangedMeanwhile(f"{self.path} has a newer version than {old.number}")

    def _write(self, df: DataFrame, by: list[str], batch: int | None = None, packed: bool = False) -> list[dict]:
        """Write ``df`` into a new load; its partition folders with their numbers of files and bytes."""
        load = f"{LOAD}={uuid.uuid4().hex}"
        self._made.append(f"data/{load}")
        df.write.partitionBy(*by).parquet(f"{self.path}/data/{load}")
        found: dict[str, dict] = {}
        files = self._fs.listFiles(self._at(f"data/{load}"), True)
        while files.hasNext():
            file = files.next()
            if file.getPath().getName().endswith(".parquet"):
                partition = file.getPath().getParent().toString().split(load, 1)[1].strip("/")
                at = found.setdefault(partition, {
                    "partition": unquote(partition), "folder": f"{load}/{partition}".strip("/"),
                    "files": 0, "bytes": 0, "batch": batch, "packed": packed})
                at["files"] += 1
                at["bytes"] += file.getLen()
        return list(found.values())

    def _frame(self, version: _Version, folders: list[dict]) -> DataFrame:
        schema = T.StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())]))
        return (read.option("basePath", f"{self.path}/data").parquet(*[f"{self.path}/data/{f['folder']}" for f in folders])
                .select(*[f"`{c}`" for c in schema.names]))

    def exists(self) -> bool:
        """Whether the table has been stored and not dropped since."""
        return self._version().schema is not None

    def read(self, batch: int | None = None) -> DataFrame:
        """The rows of the current version; with ``batch``, those that this batch appended last."""
        version = self._version()
        if version.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return self._frame(version, [f for f in version.folders if batch is None or f["batch"] == batch])

    def holds_batch(self, batch: int) -> bool:
        """Whether the numbered ``batch`` has been appended."""
        return self._version().batch >= batch

    def files(self) -> dict[str, dict]:
        """Number of data files and bytes per partition (``month=2024-01-01``; empty without partitions)."""
        found: dict[str, dict] = {}
        for f in self._version().folders:
            at = found.setdefault(f["partition"], {"files": 0, "bytes": 0})
            at["files"] += f["files"]
            at["bytes"] += f["bytes"]
        return found

    def append(self, df: DataFrame, partition_by: list[str] | None = None, batch: int | None = None) -> None:
        """Add rows. The first append decides the columns and partitions.

        Rows of one partition are brought together first, so a load adds about one
        file per partition it touches, and more only where they would be large.
        Numbered batches rise; one that the table holds already is left out, so a
        repeated batch counts once.
        """
        old = self._version()
        if batch is not None and old.batch >= batch:
            return
        by = old.by if old.schema else list(partition_by or [])
        if old.schema:
            df = df.select(*[f"`{c}`" for c in T.StructType.fromJson(old.schema).names])
        new = self._write(df.hint("rebalance", *by) if by else df, by, batch)
        self._publish(old, schema=old.schema or df.schema.jsonValue(), by=by, folders=old.folders + new,
                      batch=old.batch if batch is None else batch)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace all rows, and the columns, and return them as stored. ``df`` may read the table itself.

        Without ``partition_by`` the table keeps the partitions it has.
        """
        old = self._version()
        by = old.by if partition_by is None else list(partition_by)
        new = self._write(df.hint("rebalance", *by) if by else df, by)
        self._publish(old, schema=df.schema.jsonValue(), by=by, folders=new)
        return self.read()

    def replace_partitions(self, df: DataFrame, partitions: DataFrame) -> None:
        """Replace the rows of the partitions that ``partitions`` lists, one row each, with ``df``.

        Files of other partitions stay. ``df`` must lie in these partitions; one
        without rows in ``df`` becomes empty.
        """
        old = self._version()
        touched = {r[0] for r in partitions.select(_partition(old.by)).distinct().collect()}
        names = T.StructType.fromJson(old.schema).names
        new = self._write(df.select(*[f"`{c}`" for c in names]).hint("rebalance", *old.by), old.by)
        if strange := {f["partition"] for f in new} - touched:
            raise ValueError(f"rows outside the partitions to replace: {sorted(strange)[:3]}")
        self._publish(old, folders=[f for f in old.folders if f["partition"] not in touched] + new)

    def pack(self, target_bytes: int = PACKED_BYTES, least_files: int = 2) -> list[str]:
        """Join the small files of each partition into files of about ``target_bytes``; the partitions rewritten.

        A partition below that size ends with one file; in a larger one, files of at
        least half that size stay as they are. A partition is left alone if it has
        fewer than ``least_files`` small files or got none since it was last packed.
        """
        old = self._version()
        partitions: dict[str, list[dict]] = {}
        for f in old.folders:
            partitions.setdefault(f["partition"], []).append(f)
        joined: dict[int, list[dict]] = {}  # by the number of files that a partition's rows need
        for folders in partitions.values():
            if sum(f["bytes"] for f in folders) >= target_bytes:
                folders = [f for f in folders if f["bytes"] / f["files"] < target_bytes / 2]
            if sum(f["files"] for f in folders) >= least_files and not all(f["packed"] for f in folders):
                need = math.ceil(sum(f["bytes"] for f in folders) / target_bytes)
                joined.setdefault(max(1, need), []).extend(folders)
        if not joined:
            return []
        new, names = [], T.StructType.fromJson(old.schema).names
        for need, folders in joined.items():
            # Each file is written by a task of its own, so that none sorts the rows of several.
            found = sorted({f["partition"] for f in folders})
            first = F.broadcast(self.spark.createDataFrame([(p, i * need) for i, p in enumerate(found)], "_partition string, _first long"))
            task = F.col("_first") + F.pmod(F.xxhash64(*[f"`{c}`" for c in names]), F.lit(need))
            rows = self._frame(old, folders).withColumn("_partition", _partition(old.by)).join(first, "_partition", "left")
            rows = rows.repartitionById(need * len(found), task.cast("int")).select(*[f"`{c}`" for c in names])
            new += self._write(rows, old.by, packed=True)
        gone = {f["folder"] for folders in joined.values() for f in folders}
        self._publish(old, folders=[f for f in old.folders if f["folder"] not in gone] + new)
        return sorted({f["partition"] for f in new})

    def drop(self) -> None:
        """Forget the table: readers no longer find it, and its name is free again. A table that isn't stored stays so.

        Files that this object wrote are deleted; those of earlier runs are no
        longer referred to and left to the storage's own clean-up.
        """
        old = self._version()
        if old.schema is None:
            return
        self._publish(old, schema=None, by=[], folders=[], batch=-1)
        for below in self._made:
            self._fs.delete(self._at(below), True)
        self._made = []
