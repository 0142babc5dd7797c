"""Reports over the gold trip table.

Every report takes the gold DataFrame (a stored table or the lazy batch plan)
and returns a small aggregate. Each is one partial/final hash aggregation, so
skewed keys (a zone or vendor holding a large share of trips) are combined on
the map side before the shuffle. The period filters are stated twice: on the
calendar columns, which define the report, and on the raw pickup time, which
Catalyst pushes down to the Parquet scan for row-group skipping.

Only the reports defined as ordered (monthly mean amount, monthly revenue and
passengers per hour) sort their result; elsewhere a sort would add a sampling
job and a range shuffle that no consumer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import REPORT_MONTHS, REPORT_YEAR
from tripflow.functions.scalar import pickup_window, round2
from tripflow.operators.layers import trip_minutes

PERCENTILE_ACCURACY = 20000


def in_period(gold: DataFrame, year: int = REPORT_YEAR, months=REPORT_MONTHS) -> DataFrame:
    """Gold rows whose pickup lies in ``year``, months ``months[0]..months[1]`` (UTC)."""
    lo, hi = months
    return gold.where(
        pickup_window("pickup_datetime", year, lo, hi)
        & (F.col("trip_year") == year)
        & F.col("trip_month").between(lo, hi)
    )


def _yellow_in_period(gold: DataFrame) -> DataFrame:
    return in_period(gold).where(F.col("type_id") == 1)


def avg_amount_per_trip(gold: DataFrame) -> DataFrame:
    """Mean yellow trip amount per month of the report period, rounded to cents."""
    return (
        _yellow_in_period(gold)
        .groupBy("trip_year", "trip_month")
        .agg(round2(F.avg("total_amount")).alias("avg_amount_per_trip"))
        .orderBy("trip_year", "trip_month")
    )


def monthly_revenue(gold: DataFrame) -> DataFrame:
    """Total yellow revenue per month of the report period, unrounded."""
    return (
        _yellow_in_period(gold)
        .groupBy("trip_year", "trip_month")
        .agg(F.sum("total_amount").alias("total_amount"))
        .orderBy("trip_year", "trip_month")
    )


def avg_monthly_revenue(gold: DataFrame) -> DataFrame:
    """Mean of the monthly yellow revenue over the months that have trips.

    One row; DECIMAL(18,2) rounded half up; NULL when no month has trips. The
    monthly sums are not sorted first: a sort under an average is wasted work.
    """
    monthly = _yellow_in_period(gold).groupBy("trip_year", "trip_month").agg(F.sum("total_amount").alias("s"))
    return monthly.agg(F.avg("s").cast(T.DecimalType(18, 2)).alias("avg_amount"))


def _may_with_passengers(gold: DataFrame) -> DataFrame:
    return in_period(gold, REPORT_YEAR, (5, 5)).where(F.col("passenger_count").between(1, 5))


def avg_passengers_per_hour(gold: DataFrame) -> DataFrame:
    """Mean passengers per pickup hour in May 2023, both fleets, trips reporting 1-5 passengers."""
    return (
        _may_with_passengers(gold)
        .groupBy("trip_year", "trip_month", "trip_hour")
        .agg(round2(F.avg("passenger_count")).alias("avg_passenger_per_hour"))
        .orderBy("trip_year", "trip_month", "trip_hour")
    )


def avg_passengers_per_hour_by_fleet(gold: DataFrame) -> DataFrame:
    """Trips and mean passengers per pickup hour in May 2023 for each fleet (1-5 passengers), rounded to cents."""
    return (
        _may_with_passengers(gold)
        .groupBy("type_name", "trip_hour")
        .agg(F.count(F.lit(1)).alias("trips"), round2(F.avg("passenger_count")).alias("avg_passengers"))
    )


def monthly_revenue_by_fleet(gold: DataFrame) -> DataFrame:
    """Trips, revenue and unrounded mean amount per fleet and month of the report period."""
    return (
        in_period(gold)
        .groupBy("type_name", "trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select("type_name", "trip_year", "trip_month", "trips", "revenue",
                (F.col("revenue") / F.col("trips")).alias("avg_amount"))
    )


def avg_amount_by_vendor_month(gold: DataFrame) -> DataFrame:
    """Trips and mean amount (rounded) per fleet, vendor and month; unknown and NULL vendors are groups of their own."""
    return (
        in_period(gold)
        .groupBy("type_name", "vendor_id", "vendor_name", "trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), round2(F.avg("total_amount")).alias("avg_amount"))
        .select("type_name", "vendor_id", "vendor_name", "trip_year", "trip_month", "trips", "avg_amount")
    )


def hourly_trip_counts(gold: DataFrame) -> DataFrame:
    """Trips per fleet, month and pickup hour of the report period, to see the daily demand curve."""
    return (
        in_period(gold)
        .groupBy("type_name", "trip_year", "trip_month", "trip_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_trip_summary(gold: DataFrame) -> DataFrame:
    """Trips, revenue and mean reported passengers (all values) per fleet and UTC pickup date."""
    return (
        in_period(gold)
        .groupBy("type_name", F.to_date("pickup_datetime").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("passenger_count").alias("avg_passengers"),
        )
    )


def avg_trip_minutes_by_hour(gold: DataFrame) -> DataFrame:
    """Trips and mean whole-minute duration (rounded) per fleet and pickup hour, to see congestion by hour."""
    return (
        in_period(gold)
        .groupBy("type_name", "trip_hour")
        .agg(F.count(F.lit(1)).alias("trips"), round2(F.avg(trip_minutes())).alias("avg_minutes"))
    )


def trip_minutes_distribution(gold: DataFrame) -> DataFrame:
    """Trips per whole-minute duration and fleet (1 to 90 minutes in gold)."""
    return (
        in_period(gold)
        .groupBy("type_name", trip_minutes().alias("trip_minutes"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def amount_histogram(gold: DataFrame, band: float = 5.0) -> DataFrame:
    """Trips per ``band``-dollar amount band; band b covers [b, b + band)."""
    bucket = (F.floor(F.col("total_amount") / F.lit(band)) * F.lit(band)).cast(T.DoubleType())
    return (
        in_period(gold)
        .groupBy("type_name", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def weekday_hour_counts(gold: DataFrame) -> DataFrame:
    """Trips per fleet, weekday (1 = Monday to 7 = Sunday) and pickup hour."""
    dow = (F.weekday("pickup_datetime") + F.lit(1)).cast(T.IntegerType())
    return (
        in_period(gold)
        .groupBy("type_name", dow.alias("day_of_week"), "trip_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def passenger_count_distribution(gold: DataFrame) -> DataFrame:
    """Trips per reported passenger count and fleet, NULL counts included as their own group."""
    return (
        in_period(gold)
        .groupBy("type_name", "passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def unknown_vendor_report(gold: DataFrame) -> DataFrame:
    """Gold trips whose vendor has no registered name, by fleet and vendor code."""
    return (
        gold.where(F.col("vendor_name").isNull())
        .groupBy("type_name", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def out_of_period_trips(gold: DataFrame, year: int = REPORT_YEAR, months=REPORT_MONTHS) -> DataFrame:
    """Gold trips whose pickup lies outside the report period, by fleet and pickup month."""
    lo, hi = months
    inside = (F.col("trip_year") == year) & F.col("trip_month").between(lo, hi)
    return (
        gold.where(~inside)
        .groupBy("type_name", "trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def passenger_quality_by_vendor(gold: DataFrame) -> DataFrame:
    """Per fleet and vendor, trips reporting no, zero or more than five passengers (driver-reported, kept in gold)."""
    pc = F.col("passenger_count")
    return (
        gold.groupBy("type_name", "vendor_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(pc.isNull(), 1)).alias("passengers_null"),
            F.count(F.when(pc == 0, 1)).alias("passengers_zero"),
            F.count(F.when(pc > 5, 1)).alias("passengers_over_5"),
        )
    )


def approx_median_amount_by_hour(gold: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median amount per pickup hour, May 2023, both fleets."""
    return (
        in_period(gold, REPORT_YEAR, (5, 5))
        .groupBy("trip_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("total_amount", 0.5, accuracy).alias("median_amount"),
        )
    )


def approx_amount_percentiles_by_month(gold: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of the amount per fleet and month; one sketch per group."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        in_period(gold)
        .groupBy("type_name", "trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "type_name", "trip_year", "trip_month", "trips",
            F.col("q")[0].alias("amount_p50"),
            F.col("q")[1].alias("amount_p90"),
            F.col("q")[2].alias("amount_p99"),
        )
    )


def vendor_share_by_month(gold: DataFrame) -> DataFrame:
    """Each vendor's trips and revenue per fleet and month, and its share of the fleet's month.

    The shares divide by fleet-month totals computed over the aggregated rows
    (one window partition per fleet and month holds only its vendors).
    """
    per_vendor = in_period(gold).groupBy("type_name", "trip_year", "trip_month", "vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    month = Window.partitionBy("type_name", "trip_year", "trip_month")
    return per_vendor.select(
        "type_name", "trip_year", "trip_month", "vendor_id", "vendor_name", "trips", "revenue",
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        (F.col("revenue") / F.sum("revenue").over(month)).alias("revenue_share"),
    )


def top_k_by_group(counts: DataFrame, group_cols: list[str], order_cols: list, k: int, rank_name="rank"):
    """Keep the first ``k`` rows of each group by ``order_cols`` (a top-k report).

    Runs on already aggregated rows, so one window partition holds one group's
    distinct keys, never its raw rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def stored_gold_reports(gold: DataFrame) -> DataFrame:
    """The three business reports in one table: report, trip_year, trip_month, trip_hour and value.

    Keys that a report lacks are NULL.
    """
    parts = (
        (avg_amount_per_trip(gold), "avg_amount_per_trip", "avg_amount_per_trip"),
        (avg_monthly_revenue(gold), "avg_monthly_revenue", "avg_amount"),
        (avg_passengers_per_hour(gold), "avg_passengers_per_hour", "avg_passenger_per_hour"),
    )
    out = None
    for df, name, value in parts:
        keys = [(F.col(k) if k in df.columns else F.lit(None)).cast("int").alias(k) for k in ("trip_year", "trip_month", "trip_hour")]
        part = df.select(F.lit(name).alias("report"), *keys, F.col(value).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def peak_trips_in_progress(gold: DataFrame) -> DataFrame:
    """Per fleet and UTC date, the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup until just before its dropoff. Every trip is cut at full hours,
    so each hour is counted on its own, with what began before it, and no task holds more than one
    fleet's hour.
    """
    last = F.date_trunc("HOUR", F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = F.sequence(F.date_trunc("HOUR", "pickup_datetime"), last, F.expr("INTERVAL 1 HOUR"))
    begun = F.struct(F.greatest("pickup_datetime", "hour").alias("at"), F.lit(1).alias("step"))
    ended = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step"))
    changes = (
        gold.where("dropoff_datetime > pickup_datetime")
        .select("type_name", "pickup_datetime", "dropoff_datetime", F.explode(hours).alias("hour"))
        .select("type_name", "hour", F.explode(F.array(begun, ended)).alias("change"))
        .select("type_name", "hour", "change.*")
        .where("at < hour + INTERVAL 1 HOUR")
        .groupBy("type_name", "hour", "at")
        .agg(F.sum("step").alias("step"))
    )
    so_far = Window.partitionBy("type_name", "hour").orderBy("at")
    best = F.max(F.struct(F.col("trips"), (-F.unix_micros("at")).alias("earliest"))).alias("best")
    return (
        changes.withColumn("trips", F.sum("step").over(so_far))
        .groupBy("type_name", F.to_date("hour").alias("trip_date"))
        .agg(best)
        .select("type_name", "trip_date", F.col("best.trips").alias("peak_trips"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_at"))
    )
