"""Materialized silver and gold tables, rebuilt on each refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.config import (
    BRONZE_LINEAGE_COMMENTS,
    FLEETS,
    GOLD_COMMENTS,
    GOLD_TABLE,
    GOLD_TABLE_COMMENT,
    SILVER_COMMENTS,
    Fleet,
    landing_comment,
)
from tripflow.operators.layers import GOLD_COLUMNS, SILVER_COLUMNS, gold_rows, silver_rows
from tripflow.tables import overwrite_table, read_table


def bronze_columns(fleet: Fleet) -> list[str]:
    return [f.name for f in fleet.target_schema.fields] + list(BRONZE_LINEAGE_COMMENTS)


def bronze_comments(fleet: Fleet) -> dict:
    return {c: landing_comment(c) for c in bronze_columns(fleet)}


def refresh_silver(spark: SparkSession, fleet: Fleet, bronze: DataFrame, root: str) -> DataFrame:
    """Rebuild the fleet's silver table from its bronze rows and return it as stored."""
    return overwrite_table(
        spark, silver_rows(bronze, fleet), fleet.silver_table, root, fleet.table_comment_silver, SILVER_COMMENTS
    )


GOLD_PARTITIONS = ("trip_year", "trip_month")


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild gold from both silver tables (after both are refreshed) and return it.

    Gold is stored partitioned by pickup year and month, so month filters of the
    reports read only their partitions; it is returned in its documented order.
    """
    silvers = [read_table(spark, f.silver_table, list(SILVER_COLUMNS)) for f in FLEETS]
    return overwrite_table(
        spark, gold_rows(*silvers, by_month=True), GOLD_TABLE, root, GOLD_TABLE_COMMENT, GOLD_COMMENTS,
        partition_by=GOLD_PARTITIONS, gathered=True,
    )


def gold_table(spark: SparkSession) -> DataFrame:
    return read_table(spark, GOLD_TABLE, list(GOLD_COLUMNS))
