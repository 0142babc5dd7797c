"""What gold reported after each refresh, kept so that restated months can be explained."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.plans.reports import monthly_revenue_by_fleet
from tripflow.tables import read_if_there, table_location

REVENUE_HISTORY = "gold.revenue_history"
KEYS = ("type_name", "trip_year", "trip_month")


def record_revenue(spark: SparkSession, gold: DataFrame, root: str, landed_at: dt.datetime) -> None:
    """Append gold's monthly trips and revenue as they are after the refresh of the files landed by ``landed_at``.

    Recorded figures never change: a refresh that is run again for the same landing time adds nothing.
    """
    target = f"{table_location(root, REVENUE_HISTORY)}/refresh={int(landed_at.timestamp() * 1_000_000)}"
    if read_if_there(spark, target) is not None:
        return
    figures = monthly_revenue_by_fleet(gold).select(F.lit(landed_at).alias("landed_at"), *KEYS, "trips", "revenue")
    # One file of a few rows, so that the record is there as a whole or not at all.
    figures.repartition(1).write.mode("append").parquet(target)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded figure beside that of the same fleet and month at the refresh before, NULL if it had none."""
    history = spark.read.parquet(table_location(root, REVENUE_HISTORY)).drop("refresh")
    refreshes = history.select("landed_at").distinct()  # one row for each refresh, so one window is small
    refreshes = refreshes.withColumn("before", F.lag("landed_at").over(Window.orderBy("landed_at")))
    earlier = history.select(
        F.col("landed_at").alias("before"), *KEYS,
        F.col("trips").alias("previous_trips"), F.col("revenue").alias("previous_revenue"),
    )
    return (
        history.join(refreshes, "landed_at")
        .join(earlier, ["before", *KEYS], "left")
        .select("landed_at", *KEYS, "trips", "revenue", "previous_trips", "previous_revenue")
    )
