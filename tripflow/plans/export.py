"""Export of gold as a Parquet folder partitioned by pickup year and month.

Month filters on the export read only their partitions. Rows are rebalanced by month before the
write, so a month has as many files as its size asks for, however many tasks gold has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.layers import GOLD_COLUMNS

PARTITION_COLUMNS = ("trip_year", "trip_month")


def export_gold_by_month(gold: DataFrame, target: str, max_records_per_file: int = 5_000_000) -> None:
    """Write gold's month folders into ``target``, a new folder; an existing one is an error, never overwritten."""
    (
        gold.select(*GOLD_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )


def read_gold_export(spark: SparkSession, target: str) -> DataFrame:
    """Read an export back with gold's column order and types restored."""
    df = spark.read.parquet(target)
    types = {c: F.col(c).cast(T.IntegerType()).alias(c) for c in PARTITION_COLUMNS}
    return df.select(*[types.get(c, F.col(c)) for c in GOLD_COLUMNS])
