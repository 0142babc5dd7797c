"""Streams downstream of bronze: silver and gold appends and running aggregates.

Each stream reads the bronze folders (or the silver sink folders) with the
Parquet file source, whose checkpoint records the files already processed, so
every bronze row is processed exactly once across stops and restarts. All run
with ``trigger(availableNow=True)``: a refresh processes what is new and stops.

* Silver is appended with the Parquet file sink, which commits each
  micro-batch atomically through its ``_spark_metadata`` log. Gold writes one folder
  for each micro-batch, with few files for each month in it. Rows appended
  earlier keep their ``processed_at`` and ``updated_at``.
* Everything derived keeps the bronze batch it came from. Readers leave out batches
  that the bronze log has replaced, so a correction of bronze holds here, too.
* Running aggregates (trips and revenue per month, passengers per May hour,
  rejection counts per file) keep their groups in the state store and
  publish the complete, updated result as a table after each refresh. Their
  state grows with the number of groups (months, hours, files), not rows, and
  no watermark is set: a late trip updates its own month however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.config import AMOUNT_BOUNDS, FLEETS, GOLD_TABLE, MINUTE_BOUNDS, REPORT_YEAR, Fleet
from tripflow.functions.scalar import minutes_between, round2
from tripflow.operators.layers import GOLD_COLUMNS, SILVER_COLUMNS, enrich_gold, gather_months, silver_keep, silver_projection
from tripflow.plans.refresh import bronze_columns
from tripflow.session import files_kept_open, session_setting
from tripflow.sources.landing import base_name
from tripflow.streaming.ingest import (
    BATCH_COLUMN,
    bronze_location,
    bronze_log,
    bronze_schema,
    checkpoint_location,
    in_batches,
)
from tripflow.tables import latest_version, publish_version, read_if_there, register_table, table_location

MONTHLY_REVENUE_TABLE = "gold.stream_monthly_revenue"
HOURLY_PASSENGERS_TABLE = "gold.stream_hourly_passengers"
REJECTION_COUNTS_TABLE = "silver.stream_rejection_counts"
# Says which batch of which fleet's bronze table a row came from.
GOLD_BATCH_KEY = "_batch_key"
# Running aggregates hold a few hundred groups, and each partition of their state is loaded and stored at every refresh.
# A stream keeps the number that it was first started with.
STATE_PARTITIONS = 4


def batch_key(fleet: Fleet):
    return F.concat(F.lit(f"{fleet.name}-"), F.col(BATCH_COLUMN).cast("string")).alias(GOLD_BATCH_KEY)


def batch_keys(spark: SparkSession, root: str, held: bool = False) -> list[str]:
    """Keys of the bronze batches that count, of both fleets; those of held files only if asked."""
    logs = {fleet.name: bronze_log(spark, root, fleet) for fleet in FLEETS}
    return [f"{name}-{i}" for name, log in logs.items() for i in (log.batches if held else log.published)]


def bronze_stream(spark: SparkSession, root: str, fleet: Fleet) -> DataFrame:
    """New bronze rows of one fleet as a stream, with the declared bronze schema."""
    schema = bronze_schema(fleet)
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .parquet(bronze_location(root, fleet))
        .select(*bronze_columns(fleet), BATCH_COLUMN)
    )


def _start(query_builder, name: str, checkpoints: str) -> StreamingQuery:
    return (
        query_builder.queryName(name)
        .option("checkpointLocation", checkpoint_location(checkpoints, name))
        .trigger(availableNow=True)
        .start()
    )


def _start_totals(agg: DataFrame, table_folder: str, name: str, checkpoints: str) -> StreamingQuery:
    """Start a running aggregate that publishes its complete result."""
    with session_setting(agg.sparkSession, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)):
        return _start(agg.writeStream.outputMode("complete").foreachBatch(_publish(table_folder)), name, checkpoints)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for streams started together; the first failure is raised after all have stopped."""
    error = None
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as e:
            error = error or e
    if error is not None:
        raise error


def appended_location(root: str, table: str) -> str:
    """Where streams append a layer table's rows; rebuilt and merged tables have folders of their own."""
    return f"{table_location(root, table)}/appended"


def silver_stream_location(root: str, fleet: Fleet) -> str:
    return appended_location(root, fleet.silver_table)


SILVER_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("ingestion_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

STORED_SILVER = T.StructType([*SILVER_SCHEMA, T.StructField(BATCH_COLUMN, T.IntegerType())])


def ensure_folder(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Create an empty Parquet folder with ``schema`` unless it already holds data."""
    if read_if_there(spark, location) is not None:
        return
    spark.createDataFrame([], schema).write.mode("append").parquet(location)


def append_silver(spark: SparkSession, root: str, checkpoints: str) -> list[StreamingQuery]:
    """Start appending the silver rows of new bronze rows of both fleets to the silver tables."""
    queries = []
    for fleet in FLEETS:
        ensure_folder(spark, silver_stream_location(root, fleet), STORED_SILVER)
        rows = bronze_stream(spark, root, fleet).where(silver_keep(fleet)).select(*silver_projection(fleet), BATCH_COLUMN)
        writer = rows.writeStream.format("parquet").option("path", silver_stream_location(root, fleet))
        queries.append(_start(writer, f"silver_{fleet.name}", checkpoints))
    return queries


def append_gold(spark: SparkSession, root: str, checkpoints: str) -> StreamingQuery:
    """Start appending enriched rows of new silver rows of both fleets to gold."""
    union = None
    for fleet in FLEETS:
        ensure_folder(spark, silver_stream_location(root, fleet), STORED_SILVER)
        s = spark.readStream.schema(STORED_SILVER).parquet(silver_stream_location(root, fleet))
        s = s.select(*SILVER_COLUMNS, batch_key(fleet))
        union = s if union is None else union.unionByName(s)

    def append(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own folder.
        gold = enrich_gold(gather_months(batch), keep=(GOLD_BATCH_KEY,))
        writer = gold.write.mode("overwrite").partitionBy("trip_year", "trip_month")
        with files_kept_open(batch.sparkSession):
            writer.parquet(f"{appended_location(root, GOLD_TABLE)}/_gold_batch={batch_id}")

    return _start(union.writeStream.foreachBatch(append), "gold_append", checkpoints)


def read_stream_table(spark: SparkSession, location: str, columns, empty: DataFrame, only: str) -> DataFrame:
    """A sink folder's rows that meet the condition, in ``columns`` order; ``empty`` while it holds no data file."""
    df = read_if_there(spark, location)
    return (empty if df is None else df.where(only)).select(*columns)


def _bronze_both_stream(spark: SparkSession, root: str) -> DataFrame:
    union = None
    for fleet in FLEETS:
        b = bronze_stream(spark, root, fleet).select(
            F.lit(fleet.name).alias("fleet"),
            F.lit(fleet.label).alias("type_name"),
            base_name("source_file").alias("file_name"),
            F.col(fleet.pickup_column).alias("pickup_datetime"),
            F.col(fleet.dropoff_column).alias("dropoff_datetime"),
            "VendorID",
            "passenger_count",
            "total_amount",
            "_rescued_data",
            batch_key(fleet),
        )
        union = b if union is None else union.unionByName(b)
    return union


def _publish(location: str):
    """Publish each complete result as a new version; readers take the newest."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch.repartition(1), location)

    return publish


def _silver_rule(amount, minutes):
    return amount.between(*AMOUNT_BOUNDS) & minutes.between(*MINUTE_BOUNDS)


def update_monthly_revenue(spark: SparkSession, root: str, checkpoints: str) -> StreamingQuery:
    """Running trips and revenue per fleet and pickup month of the rows silver keeps."""
    b = _bronze_both_stream(spark, root)
    kept = b.where(_silver_rule(F.col("total_amount"), minutes_between("pickup_datetime", "dropoff_datetime")))
    agg = kept.groupBy(
        "type_name",
        F.year("pickup_datetime").alias("trip_year"),
        F.month("pickup_datetime").alias("trip_month"),
        GOLD_BATCH_KEY,
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    return _start_totals(agg, table_location(root, MONTHLY_REVENUE_TABLE), "monthly_revenue", checkpoints)


def update_hourly_passengers(spark: SparkSession, root: str, checkpoints: str) -> StreamingQuery:
    """Running May 2023 passengers per pickup hour (trips reporting 1 to 5 passengers)."""
    b = _bronze_both_stream(spark, root)
    from tripflow.functions.scalar import recover_double

    p = F.col("pickup_datetime")
    rows = b.where(_silver_rule(F.col("total_amount"), minutes_between("pickup_datetime", "dropoff_datetime"))).select(
        F.year(p).alias("trip_year"), F.month(p).alias("trip_month"), F.hour(p).alias("trip_hour"),
        recover_double("passenger_count").alias("passenger_count"), GOLD_BATCH_KEY,
    ).where((F.col("trip_year") == REPORT_YEAR) & (F.col("trip_month") == 5) & F.col("passenger_count").between(1, 5))
    agg = rows.groupBy("trip_year", "trip_month", "trip_hour", GOLD_BATCH_KEY).agg(
        F.sum("passenger_count").alias("passengers"), F.count(F.lit(1)).alias("trips")
    )
    return _start_totals(agg, table_location(root, HOURLY_PASSENGERS_TABLE), "hourly_passengers", checkpoints)


def update_rejection_counts(spark: SparkSession, root: str, checkpoints: str) -> StreamingQuery:
    """Running per-file counts of rows silver keeps and rejects, by rule."""
    b = _bronze_both_stream(spark, root)
    amount = F.col("total_amount")
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    agg = b.groupBy("fleet", "file_name", GOLD_BATCH_KEY).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(amount.isNull(), 1)).alias("amount_null"),
        F.count(F.when(~amount.between(*AMOUNT_BOUNDS), 1)).alias("amount_out_of_range"),
        F.count(F.when(minutes.isNull(), 1)).alias("minutes_null"),
        F.count(F.when(~minutes.between(*MINUTE_BOUNDS), 1)).alias("minutes_out_of_range"),
        F.count(F.when(_silver_rule(amount, minutes), 1)).alias("silver_rows"),
    )
    return _start_totals(agg, table_location(root, REJECTION_COUNTS_TABLE), "rejection_counts", checkpoints)


def register_running_totals(spark: SparkSession, root: str) -> None:
    """Publish the running aggregates of the batches that count, and point their catalog names there."""
    totals = {MONTHLY_REVENUE_TABLE: monthly_revenue_table, HOURLY_PASSENGERS_TABLE: hourly_passengers_table, REJECTION_COUNTS_TABLE: rejection_counts_table}
    for table, read in totals.items():
        df = read(spark, root)
        register_table(spark, table, publish_version(df.coalesce(1), f"{table_location(root, table)}/current"), df.schema)


def _totals(spark: SparkSession, root: str, table: str, keys: str, sums: str, held: bool = False) -> DataFrame:
    """The newest sums by key over the bronze batches that :func:`batch_keys` gives; empty before the first refresh."""
    path = latest_version(spark, table_location(root, table))
    df = spark.read.parquet(path) if path else spark.createDataFrame([], f"{keys}, {sums}, {GOLD_BATCH_KEY} string")
    names = [[column.split()[0] for column in part.split(", ")] for part in (keys, sums)]
    return df.where(in_batches(batch_keys(spark, root, held), GOLD_BATCH_KEY)).groupBy(*names[0]).agg(*[F.sum(n).alias(n) for n in names[1]])


def monthly_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    return _totals(spark, root, MONTHLY_REVENUE_TABLE, "type_name string, trip_year int, trip_month int", "trips bigint, revenue double")


def hourly_passengers_table(spark: SparkSession, root: str) -> DataFrame:
    df = _totals(spark, root, HOURLY_PASSENGERS_TABLE, "trip_year int, trip_month int, trip_hour int", "passengers double, trips bigint")
    return df.select(
        "trip_year", "trip_month", "trip_hour",
        round2(F.col("passengers") / F.col("trips")).alias("avg_passenger_per_hour"),
    )


def rejection_counts_table(spark: SparkSession, root: str) -> DataFrame:
    counts = ("bronze_rows", "amount_null", "amount_out_of_range", "minutes_null", "minutes_out_of_range", "silver_rows")
    return _totals(spark, root, REJECTION_COUNTS_TABLE, "fleet string, file_name string", ", ".join(f"{c} bigint" for c in counts), held=True)


def silver_append_tables(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for fleet in FLEETS:
        s = read_stream_table(
            spark, silver_stream_location(root, fleet), SILVER_COLUMNS, spark.createDataFrame([], SILVER_SCHEMA),
            in_batches(bronze_log(spark, root, fleet).published),
        )
        out = s if out is None else out.unionByName(s)
    return out


def gold_append_table(spark: SparkSession, root: str) -> DataFrame:
    empty = enrich_gold(spark.createDataFrame([], SILVER_SCHEMA))
    only = in_batches(batch_keys(spark, root), GOLD_BATCH_KEY)
    return read_stream_table(spark, appended_location(root, GOLD_TABLE), GOLD_COLUMNS, empty, only)
