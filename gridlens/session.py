"""Spark session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    The session zone is UTC so that day boundaries of zone-less readings are
    the same on every executor. AQE stays on: it coalesces small shuffle
    partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The base is ``spark.checkpoint.dir`` as the session sees it. Only a local
    session without that setting falls back to a local temporary folder; a
    cluster session without it is an error, because executors cannot share a
    machine-local path.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="gridlens-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/gridlens/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped and pandas functions are pickled by reference to their modules,
    so executors must import ``gridlens``. The package's sources are zipped on
    the driver and handed to ``addPyFile``, which distributes them like
    ``--py-files``; clusters that install the package need nothing more.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="gridlens-pyfiles-"), "gridlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where an expensive result (model fits, for instance) is read by
    several later actions. The checkpoint lives under the session's shared
    checkpoint directory, so it survives the loss of an executor.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)
