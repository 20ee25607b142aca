"""Spark session settings and shared scratch folders."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small per-series tables, skew-join splitting of hot series,
# partition coalescing) and Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "candlewick") -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh folder, registered with
    the context so that ``DataFrame.checkpoint`` works; on a cluster, whose
    executors could not see it, that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candlewick-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.removeprefix("file:")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def active_session() -> SparkSession:
    """The session of the calling thread, or the process's default session
    (worker threads that fit models concurrently have no active session)."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for the pandas steps),
    as ``--py-files`` would: zip it once per application and add the zip to
    the context. Nothing happens when it was already added."""
    with _SHIP_LOCK:
        _ship(spark)


def _ship(spark: SparkSession) -> None:
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="candlewick-pyfiles-"), "candlewick.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
