"""The batch pipeline over landed trip tables, as one lazy plan.

``bronze -> silver -> gold`` is composed without writes, so a report built on
:func:`gold_from_tables` compiles to one job: pruned Parquet scans of the
landed tables, the conform projection, the silver filter (the amount bound is
pushed into the scan), the gold projection and the report's aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import FLEETS, GREEN, YELLOW, Fleet
from tripflow.operators.layers import gold_rows, silver_rows
from tripflow.session import use_utc
from tripflow.sources.landed_tables import bronze_from_tables


def bronze(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    use_utc(spark)
    return bronze_from_tables(spark, folder, fleet)


def bronze_both(spark: SparkSession, folder: str) -> DataFrame:
    """Both fleets' bronze rows with a ``fleet`` column and the columns they share.

    The time columns are renamed to ``pickup_datetime`` and ``dropoff_datetime``.
    """
    out = None
    for fleet in FLEETS:
        b = bronze(spark, folder, fleet)
        part = b.select(
            F.lit(fleet.name).alias("fleet"),
            F.col("source_file").alias("file_name"),
            F.col(fleet.pickup_column).alias("pickup_datetime"),
            F.col(fleet.dropoff_column).alias("dropoff_datetime"),
            "VendorID",
            "passenger_count",
            "trip_distance",
            "PULocationID",
            "DOLocationID",
            "payment_type",
            "tip_amount",
            "total_amount",
            "_rescued_data",
        )
        out = part if out is None else out.unionByName(part)
    return out


def silver(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    return silver_rows(bronze(spark, folder, fleet), fleet)


def gold_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows derived from the landed tables of both fleets."""
    return gold_rows(silver(spark, folder, YELLOW), silver(spark, folder, GREEN))
