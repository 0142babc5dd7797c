"""Small stored summaries of each landing file's trips, from which any span of months is profiled.

A summary holds the number of trips and a mergeable sketch each of amounts and durations. Its size has a bound
however many trips the file has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import FLEETS
from tripflow.functions.scalar import minutes_between
from tripflow.sources.landing import base_name
from tripflow.streaming.ingest import in_batches, log_batches, logged_batches, read_bronze
from tripflow.streaming.layers import batch_key, batch_keys
from tripflow.tables import read_if_there, table_location

SUMMARY_TABLE = "bronze.trip_summaries"
#: The sketches' size: ranks are within 0.011% of the trips with a probability of 99%.
SKETCH_SIZE = 65535
QUANTILES = {"p50": "0.5", "p99": "0.99", "p999": "0.999"}
_KEY = "batch"


def update_summaries(spark: SparkSession, root: str) -> int:
    """Summarise the files of bronze batches that came since the last call; returns the number of batches.

    Only their rows are read. A corrected file comes as a new batch, and the summary of the old one no
    longer counts. What an interrupted call wrote is replaced by the next.
    """
    location = table_location(root, SUMMARY_TABLE)
    new = set(batch_keys(spark, root, held=True)) - logged_batches(spark, location)
    if not new:
        return 0
    rows = None
    for fleet in FLEETS:
        part = read_bronze(spark, root, fleet, with_batch=True).select(
            F.lit(fleet.label).alias("type"), base_name("source_file").alias("file_name"), "total_amount",
            minutes_between(fleet.pickup_column, fleet.dropoff_column).alias("minutes"), batch_key(fleet).alias(_KEY),
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(in_batches(new, _KEY)).where("total_amount > 0 AND minutes > 0")
    summed = rows.groupBy("type", "file_name", _KEY).agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_double("total_amount", SKETCH_SIZE).alias("amounts"),
        F.kll_sketch_agg_bigint("minutes", SKETCH_SIZE).alias("durations"),
    )
    summed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_KEY).parquet(location)
    log_batches(spark, location, sorted(new))
    return len(new)


def percentiles_by_span(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Trips and approximate percentiles of amount and whole minutes for every span of months, from summaries alone.

    ``files`` has file_name, fleet and data_month, the month a file counts for. A span without trips has no row.
    """
    schema = f"type string, file_name string, trips bigint, amounts binary, durations binary, {_KEY} string"
    stored = read_if_there(spark, table_location(root, SUMMARY_TABLE), schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    kinds = F.create_map(*[F.lit(v) for f in FLEETS for v in (f.name, f.label)])
    files = files.select("file_name", kinds[F.col("fleet")].alias("type"), "data_month")
    counted = stored.where(in_batches(batch_keys(spark, root, held=True), _KEY)).join(files, ["type", "file_name"])
    months = files.select("type", F.col("data_month").alias("first_month")).distinct()
    spans = months.join(months.withColumnRenamed("first_month", "last_month"), "type").where("first_month <= last_month")
    merged = counted.join(spans, "type").where("data_month BETWEEN first_month AND last_month").groupBy("type", "first_month", "last_month").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("a"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("d")
    )
    read = lambda sketch, kind, name: [
        F.expr(f"kll_sketch_get_quantile_{kind}({sketch}, {p}D)").alias(f"{name}_{label}") for label, p in QUANTILES.items()
    ]
    return merged.select("type", "first_month", "last_month", "trips", *read("a", "double", "total_amount"), *read("d", "bigint", "duration"))
