"""Runnable jobs over a folder of landed trip tables.

Each job takes ``(spark, folder)``: ``folder`` holds the landed trip tables
(``yellow_trips*``, ``green_trips*``, each row tagged with its landing
``file_name``) and ``landing_files``. Reports compose bronze, silver and gold
lazily and return one plan; build jobs write their layer tables under the
session's warehouse folder and return them as stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import FLEETS, GREEN, REPORT_YEAR, RESCUE_COLUMN, YELLOW
from tripflow.operators.rescue import conform_to_target
from tripflow.operators.layers import silver_keep
from tripflow.plans import anomalies, batch, forecast, profiles, quality, reports
from tripflow.plans.refresh import refresh_gold, refresh_silver
from tripflow.session import create_layers, use_utc, warehouse_dir
from tripflow.sources.landed_tables import FILE_NAME, landed_tables, landing_files, raw_file_rows
from tripflow.tables import overwrite_table

QUARANTINE_TABLE = "silver.rejected_taxi_tripdata"
QUARANTINE_COMMENT = "Bronze trips that silver drops, with the rule or rules each one fails."
QUARANTINE_COMMENTS = {
    "fleet": "yellow or green.",
    "file_name": "Landing file the trip came from.",
    "trip_minutes": "Whole minutes from pickup to dropoff; NULL when a time is NULL.",
    "bad_amount": "True when total_amount is NULL or outside the silver bounds.",
    "bad_minutes": "True when the duration is NULL or outside the silver bounds.",
}

# Charge columns whose sum should equal total_amount, where a fleet has them.
CHARGE_COLUMNS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee",
)


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold trips derived lazily from the landed tables (bronze, silver and gold in one plan)."""
    return batch.gold_from_tables(spark, folder)


def bronze_both(spark: SparkSession, folder: str) -> DataFrame:
    """Both fleets' bronze rows derived lazily from the landed tables, with the columns they share."""
    return batch.bronze_both(spark, folder)


# Layer builds -------------------------------------------------------------------


def silver_yellow_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver.mv_yellow_taxi_tripdata from the yellow landed trips."""
    use_utc(spark)
    create_layers(spark)
    return refresh_silver(spark, YELLOW, batch.bronze(spark, folder, YELLOW), warehouse_dir(spark))


def silver_green_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver.mv_green_taxi_tripdata from the green landed trips."""
    use_utc(spark)
    create_layers(spark)
    return refresh_silver(spark, GREEN, batch.bronze(spark, folder, GREEN), warehouse_dir(spark))


def gold_trips_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both silver tables, then gold.mv_taxi_tripdata from them."""
    use_utc(spark)
    create_layers(spark)
    root = warehouse_dir(spark)
    for fleet in FLEETS:
        refresh_silver(spark, fleet, batch.bronze(spark, folder, fleet), root)
    return refresh_gold(spark, root)


def gold_monthly_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export gold to a Parquet folder partitioned by pickup year and month and read it back."""
    from tripflow.plans.export import export_gold_by_month, read_gold_export

    use_utc(spark)
    target = f"{warehouse_dir(spark)}/exports/gold_by_month-{uuid.uuid4().hex[:12]}"
    export_gold_by_month(gold(spark, folder), target)
    return read_gold_export(spark, target)


# Gold reports -------------------------------------------------------------------


def avg_amount_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yellow trip amount per month of the report period, rounded to cents."""
    return reports.avg_amount_per_trip(gold(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total yellow revenue per month of the report period, unrounded."""
    return reports.monthly_revenue(gold(spark, folder))


def avg_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the monthly yellow revenue over the months that have trips."""
    return reports.avg_monthly_revenue(gold(spark, folder))


def avg_passengers_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passengers per pickup hour in May 2023, both fleets, trips reporting 1-5 passengers."""
    return reports.avg_passengers_per_hour(gold(spark, folder))


def avg_passengers_per_hour_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean passengers per pickup hour in May 2023 for each fleet (1-5 passengers), rounded to cents."""
    return reports.avg_passengers_per_hour_by_fleet(gold(spark, folder))


def monthly_revenue_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and unrounded mean amount per fleet and month of the report period."""
    return reports.monthly_revenue_by_fleet(gold(spark, folder))


def avg_amount_by_vendor_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean amount (rounded) per fleet, vendor and month; unknown and NULL vendors are groups of
    their own.
    """
    return reports.avg_amount_by_vendor_month(gold(spark, folder))


def hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per fleet, month and pickup hour of the report period, to see the daily demand curve."""
    return reports.hourly_trip_counts(gold(spark, folder))


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean reported passengers (all values) per fleet and UTC pickup date."""
    return reports.daily_trip_summary(gold(spark, folder))


def avg_trip_minutes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean whole-minute duration (rounded) per fleet and pickup hour, to see congestion by hour."""
    return reports.avg_trip_minutes_by_hour(gold(spark, folder))


def trip_minutes_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per whole-minute duration and fleet (1 to 90 minutes in gold)."""
    return reports.trip_minutes_distribution(gold(spark, folder))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per ``band``-dollar amount band; band b covers [b, b + band)."""
    return reports.amount_histogram(gold(spark, folder))


def weekday_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per fleet, weekday (1 = Monday to 7 = Sunday) and pickup hour."""
    return reports.weekday_hour_counts(gold(spark, folder))


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per reported passenger count and fleet, NULL counts included as their own group."""
    return reports.passenger_count_distribution(gold(spark, folder))


def unknown_vendor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gold trips whose vendor has no registered name, by fleet and vendor code."""
    return reports.unknown_vendor_report(gold(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Gold trips whose pickup lies outside the report period, by fleet and pickup month."""
    return reports.out_of_period_trips(gold(spark, folder))


def passenger_quality_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet and vendor, trips reporting no, zero or more than five passengers (driver-reported, kept in
    gold).
    """
    return reports.passenger_quality_by_vendor(gold(spark, folder))


def approx_median_amount_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Exact trip count and approximate median amount per pickup hour, May 2023, both fleets."""
    return reports.approx_median_amount_by_hour(gold(spark, folder))


def approx_amount_percentiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of the amount per fleet and month; one sketch per group."""
    return reports.approx_amount_percentiles_by_month(gold(spark, folder))


def vendor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's trips and revenue per fleet and month, and its share of the fleet's month."""
    return reports.vendor_share_by_month(gold(spark, folder))


# Bronze-level quality reports ---------------------------------------------------


def charge_mismatch_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, trips whose total differs from the sum of their typed charge columns."""
    out = None
    for fleet in FLEETS:
        b = batch.bronze(spark, folder, fleet)
        charges = tuple(c for c in CHARGE_COLUMNS if c in b.columns)
        part = quality.charge_mismatch(
            b.select(F.lit(fleet.name).alias("fleet"), F.col("source_file").alias("file_name"), "total_amount",
                     *charges),
            charges,
        )
        out = part if out is None else out.unionByName(part)
    return out


def silver_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: bronze rows, failures of each silver rule (NULL or out of range), silver rows."""
    return quality.silver_rejection_summary(bronze_both(spark, folder))


def silver_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver's rejected bronze rows to the quarantine table beside silver and return it."""
    create_layers(spark)
    rejected = quality.silver_reject_rows(bronze_both(spark, folder))
    return overwrite_table(
        spark, rejected, QUARANTINE_TABLE, warehouse_dir(spark), QUARANTINE_COMMENT, QUARANTINE_COMMENTS
    )


def rescued_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze source file, each key found in the rescue column and the rows holding it."""
    return quality.rescued_key_summary(bronze_both(spark, folder))


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, charged amount and tips per fleet and payment type over all bronze rows."""
    return quality.payment_type_summary(bronze_both(spark, folder))


def pickup_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per fleet and pickup zone; a hot zone is combined map-side."""
    return quality.pickup_zone_counts(bronze_both(spark, folder))


def zone_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean distance and mean amount per fleet and pickup-dropoff zone pair, outliers included."""
    return quality.zone_pair_summary(bronze_both(spark, folder))


def top_pickup_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` busiest pickup zones per fleet and pickup month (ties to the lower zone)."""
    return quality.top_pickup_zones_by_month(bronze_both(spark, folder))


def zone_revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per fleet, pickup zone and pickup hour for the report period."""
    return quality.zone_revenue_by_hour(bronze_both(spark, folder))


def approx_distinct_zone_pairs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact trips and approximate distinct zone pairs per fleet and pickup month (HyperLogLog++)."""
    return quality.approx_distinct_zone_pairs_by_month(bronze_both(spark, folder))


def amount_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p99 and p99.9 of amount and whole-minute duration per fleet."""
    return quality.amount_duration_percentiles(bronze_both(spark, folder))


def exact_percentile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50, p99 and p99.9 of amount and duration per fleet."""
    return quality.exact_percentile_profile(bronze_both(spark, folder))


def outlier_bound_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bounds derived from the exact per-fleet percentile profile of bronze."""
    return quality.outlier_bounds(quality.exact_percentile_profile(bronze_both(spark, folder)))


def rescue_recovery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: landed vendor and passenger values against silver's recovery."""
    use_utc(spark)
    out = None
    kept = (FILE_NAME, "landed_vendor", "landed_passengers")
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            df = df.withColumns({"landed_vendor": F.col("VendorID"), "landed_passengers": F.col("passenger_count").cast("double")})
            part = conform_to_target(df, fleet.target_schema, kept).select(*kept, "VendorID", "passenger_count", RESCUE_COLUMN)
            out = part if out is None else out.unionByName(part)
    return quality.rescue_recovery_check(out)


def file_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per fleet from the landed rows through bronze, silver and gold."""
    use_utc(spark)
    landed = None
    for fleet in FLEETS:
        part = raw_file_rows(spark, folder, fleet, {}).select(F.lit(fleet.name).alias("fleet"))
        landed = part if landed is None else landed.unionByName(part)
    silver = batch.silver(spark, folder, YELLOW).unionByName(batch.silver(spark, folder, GREEN))
    return quality.file_row_reconciliation(landed, bronze_both(spark, folder), silver, gold(spark, folder))


# Landing-file profiles ----------------------------------------------------------

numeric_profile = profiles.numeric_profile
numeric_profile_by_file = profiles.numeric_profile_by_file
time_range_profile = profiles.time_range_profile
landing_schema_profile = profiles.landing_schema_profile
schema_drift_report = profiles.schema_drift_report
null_profile_by_file = profiles.null_profile_by_file
landing_file_inventory = profiles.landing_file_inventory
late_rows_by_file = profiles.late_rows_by_file
duplicate_trips_by_file = profiles.duplicate_trips_by_file


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet and date, the most trips under way at once and when that was first reached."""
    return reports.peak_trips_in_progress(gold(spark, folder))


def landing_delay_report(spark: SparkSession, folder: str, most_days: int = 60) -> DataFrame:
    """Per landing file, the delay from its modification to its landing; longer ones than ``most_days`` are backfills."""
    delay = "unix_micros(landed_at) - unix_micros(modified_at)"
    return landing_files(spark, folder).selectExpr(
        "file_name", "fleet", "data_month", "modified_at", "landed_at",
        f"({delay}) div 1000000 AS delay_seconds", f"{delay} > {most_days} * 86400000000 AS backfill",
    )


def value_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each landing file have shifted from the month before, by column."""
    values = None
    for fleet in FLEETS:
        part = raw_file_rows(spark, folder, fleet, {name: "double" for name in anomalies.DRIFT_COLUMNS})
        values = part if values is None else values.unionByName(part)
    return anomalies.value_drift(values, landing_files(spark, folder))


def pickup_demand_forecast(spark: SparkSession, folder: str, month: dt.date = dt.date(REPORT_YEAR, 5, 1)) -> DataFrame:
    """Expected and actual pickups of each zone in every hour of a month, forecast from the four months before."""
    return forecast.pickup_forecast(bronze_both(spark, folder), month)


def implausible_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips inside silver's bounds whose fare is over 20 dollars off what distance and duration suggest."""
    trips = None
    for fleet in FLEETS:
        part = batch.bronze(spark, folder, fleet).where(silver_keep(fleet)).select(
            F.lit(fleet.name).alias("fleet"), F.col("source_file").alias("file_name"),
            F.col(fleet.pickup_column).alias("pickup_datetime"), F.col(fleet.dropoff_column).alias("dropoff_datetime"),
            "RatecodeID", "trip_distance", "fare_amount",
        )
        trips = part if trips is None else trips.unionByName(part)
    return anomalies.implausible_fares(trips, [fleet.name for fleet in FLEETS])
