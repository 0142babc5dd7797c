"""Side outputs of bronze ingestion: a file-arrival audit and schema-drift alerts.

Both run inside the ingestion micro-batch that ingests a file, on the rows
that batch wrote, and overwrite their own ``_batch_id=<id>`` partition: a
replayed batch replaces its audit rows and alerts instead of repeating them,
and a file's rows are audited together because one batch ingests the whole
file. Alerts never stop ingestion; the drifted values are already rescued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.rescue import drift_issues
from tripflow.sources.landing import base_name
from tripflow.streaming.ingest import BATCH_COLUMN, BatchContext
from tripflow.tables import read_if_there, table_location

AUDIT_TABLE = "bronze.file_arrival_audit"
DRIFT_ALERT_TABLE = "bronze.schema_drift_alerts"

AUDIT_COLUMNS = ("file_name", "fleet", "rows", "min_pickup", "max_pickup", "ingested_at")
ALERT_COLUMNS = ("fleet", "file_name", "column_name", "issue", "file_type", "target_type")

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("fleet", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
    ]
)


def _partition(root: str, table: str, fleet_name: str, batch_id: int) -> str:
    """Each fleet's stream numbers its batches from 0, so the partition names both."""
    return f"{table_location(root, table)}/_source={fleet_name}/{BATCH_COLUMN}={batch_id}"


def file_audit_rows(rows: DataFrame, fleet_name: str, pickup_column: str) -> DataFrame:
    """One audit row per source file of a batch's bronze rows."""
    return rows.groupBy(base_name("source_file").alias("file_name")).agg(
        F.lit(fleet_name).alias("fleet"),
        F.count(F.lit(1)).alias("rows"),
        F.min(pickup_column).alias("min_pickup"),
        F.max(pickup_column).alias("max_pickup"),
        F.max("ingestion_at").alias("ingested_at"),
    )


def file_arrival_audit(root: str):
    """Monitor writing one audit row per ingested landing file."""

    def monitor(spark: SparkSession, ctx: BatchContext) -> None:
        audit = file_audit_rows(ctx.rows, ctx.fleet.name, ctx.fleet.pickup_column).select(*AUDIT_COLUMNS)
        audit.repartition(1).write.mode("overwrite").parquet(_partition(root, AUDIT_TABLE, ctx.fleet.name, ctx.batch_id))

    return monitor


def schema_drift_alerts(root: str):
    """Monitor writing one alert per landing-file column that disagrees with the bronze schema.

    Works from the schema groups the ingestion batch already read: one schema
    per group of files, no footer is read twice.
    """

    def monitor(spark: SparkSession, ctx: BatchContext) -> None:
        records = []
        for group, schema in ctx.groups:
            issues = list(drift_issues(schema, ctx.fleet.target_schema))
            for path in group:
                name = path.rstrip("/").rsplit("/", 1)[-1]
                for column, issue, file_type, target_type in issues:
                    records.append((ctx.fleet.name, name, column, issue, file_type, target_type))
        alerts = spark.createDataFrame(records, ALERT_SCHEMA)
        alerts.repartition(1).write.mode("overwrite").parquet(_partition(root, DRIFT_ALERT_TABLE, ctx.fleet.name, ctx.batch_id))

    return monitor


def _read_partitioned(spark: SparkSession, root: str, table: str, columns, empty_schema: str) -> DataFrame:
    df = read_if_there(spark, table_location(root, table))
    if df is None:
        return spark.createDataFrame([], empty_schema)
    return df.select(*columns)


def read_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return _read_partitioned(
        spark, root, AUDIT_TABLE, AUDIT_COLUMNS,
        "file_name string, fleet string, rows bigint, min_pickup timestamp, max_pickup timestamp, "
        "ingested_at timestamp",
    )


def read_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _read_partitioned(
        spark, root, DRIFT_ALERT_TABLE, ALERT_COLUMNS,
        "fleet string, file_name string, column_name string, issue string, file_type string, target_type string",
    )
