"""Session helpers: time zone, shared folders and namespaces."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripflow.config import LAYERS


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Landed times are UTC instants; calendar fields (year, month, day, hour) and
    the report periods are defined in UTC, so every job calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """The session with another value of one setting; the earlier one holds again afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def files_kept_open(spark: SparkSession):
    """Let tasks write rows into the folders of a partitioned table as they come.

    Without files to keep open, a task first sorts all its rows by folder. It still does if it has rows for more
    than 32 folders.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "32")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints and lineage-cutting writes go under it. Only a local
    session (tests, a laptop) may lack the setting: it then gets a private
    temporary folder, recorded in the session so later calls agree. On a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of that machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        d = tempfile.mkdtemp(prefix="tripflow-shared-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    path = f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def create_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create the bronze, silver and gold namespaces if they are missing."""
    for layer in layers:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
