"""Landing files too many of whose trips fail silver's rules: kept in bronze, and out of silver and gold.

Each file's rows and failures are counted once, when its batch is new, and stored. The log of the bronze table
remembers which files are held (:mod:`tripflow.streaming.batch_log`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.layers import silver_keep
from tripflow.sources.landing import base_name
from tripflow.streaming.batch_log import HELD, RELEASED
from tripflow.streaming.ingest import (
    BATCH_COLUMN,
    bronze_log,
    in_batches,
    log_batches,
    logged_batches,
    read_bronze,
    replace_batches,
)
from tripflow.streaming.layers import batch_key
from tripflow.tables import read_if_there, table_location

FAILURES_TABLE = "bronze.file_failures"
_KEY = "batch"
FAILURES = f"fleet string, file_name string, bronze_rows bigint, failed_rows bigint, {_KEY} string"


def _count_failures(spark: SparkSession, root: str, fleets) -> None:
    """Store bronze_rows and failed_rows of the files in batches that came since the last call."""
    location = table_location(root, FAILURES_TABLE)
    known = logged_batches(spark, location)
    for fleet in fleets:
        new = sorted(i for i in bronze_log(spark, root, fleet).batches if f"{fleet.name}-{i}" not in known)
        if not new:
            continue
        rows = read_bronze(spark, root, fleet, with_batch=True).where(F.col(BATCH_COLUMN).isin(new))
        counted = rows.groupBy(F.lit(fleet.name).alias("fleet"), base_name("source_file").alias("file_name"), batch_key(fleet).alias(_KEY)).agg(
            F.count("*").alias("bronze_rows"), (F.count("*") - F.count(F.when(silver_keep(fleet), 1))).alias("failed_rows")
        )
        counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_KEY).parquet(location)
        log_batches(spark, location, [f"{fleet.name}-{i}" for i in new])


def file_verdicts(spark: SparkSession, root: str, fleets) -> DataFrame:
    """fleet, file_name, bronze_rows, failed_rows and held of every landing file in bronze, as the last refresh counted."""
    stored = read_if_there(spark, table_location(root, FAILURES_TABLE), FAILURES)
    if stored is None:
        stored = spark.createDataFrame([], FAILURES)
    logs = {fleet.name: bronze_log(spark, root, fleet) for fleet in fleets}
    held = F.lit(False)
    for name, log in logs.items():
        held = held | ((F.col("fleet") == name) & F.col("file_name").isin(list(log.held)))
    current = in_batches([f"{name}-{i}" for name, log in logs.items() for i in log.batches], _KEY)
    return stored.where(current).select("fleet", "file_name", "bronze_rows", "failed_rows", held.alias("held"))


def hold_suspect_files(spark: SparkSession, root: str, fleets, most_failing: float) -> list[str]:
    """Hold every file with a larger share of failing rows than ``most_failing``; returns those newly held.

    Released files stay released until they are replaced. Refreshes call this between bronze and silver if
    the lakehouse sets ``most_failing``.
    """
    _count_failures(spark, root, fleets)
    suspect = F.col("failed_rows") > F.col("bronze_rows") * F.lit(Decimal(str(most_failing)))
    found = file_verdicts(spark, root, fleets).where(suspect).collect()
    moved = []
    for fleet in fleets:
        log = bronze_log(spark, root, fleet)
        names = sorted(r["file_name"] for r in found if r["fleet"] == fleet.name and log.files.get(r["file_name"]) not in (HELD, RELEASED))
        if names:
            rows = read_bronze(spark, root, fleet, with_batch=True)
            touched = sorted(r[0] for r in rows.where(base_name("source_file").isin(names)).select(BATCH_COLUMN).distinct().collect())
            replace_batches(spark, root, fleet, touched, rows.where(F.col(BATCH_COLUMN).isin(touched)), dict.fromkeys(names, HELD))
            moved += names
    if moved:
        _count_failures(spark, root, fleets)  # their batches are new
    return moved
