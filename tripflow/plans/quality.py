"""Data-quality reports over bronze: silver's rejections, rescued values, raw trip mixes.

Inputs are the union of both fleets' bronze rows as produced by
:func:`tripflow.plans.batch.bronze_both` (or read from the bronze tables),
with ``fleet``, ``file_name`` and ``pickup_datetime``/``dropoff_datetime``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import AMOUNT_BOUNDS, MINUTE_BOUNDS, REPORT_MONTHS, REPORT_YEAR, RESCUE_COLUMN
from tripflow.functions.scalar import minutes_between, pickup_window, recover_double, recover_int
from tripflow.operators.frames import profile_percentiles
from tripflow.operators.layers import amount_ok, bad_amount, bad_minutes, minutes_ok
from tripflow.operators.quantiles import exact_quantiles
from tripflow.plans.reports import PERCENTILE_ACCURACY, top_k_by_group

QUANTILES = (0.5, 0.99, 0.999)


def _minutes() -> F.Column:
    return minutes_between("pickup_datetime", "dropoff_datetime")


def silver_rejection_summary(bronze: DataFrame) -> DataFrame:
    """Per landing file: bronze rows, failures of each silver rule (NULL or out of range), silver rows."""
    amount = F.col("total_amount")
    minutes = _minutes()
    lo_a, hi_a = AMOUNT_BOUNDS
    lo_m, hi_m = MINUTE_BOUNDS
    return (
        bronze.groupBy("fleet", "file_name")
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count(F.when(amount.isNull(), 1)).alias("amount_null"),
            F.count(F.when(~amount.between(lo_a, hi_a), 1)).alias("amount_out_of_range"),
            F.count(F.when(minutes.isNull(), 1)).alias("minutes_null"),
            F.count(F.when(~minutes.between(lo_m, hi_m), 1)).alias("minutes_out_of_range"),
            F.count(F.when(amount_ok(amount) & minutes_ok(minutes), 1)).alias("silver_rows"),
        )
    )


def silver_reject_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver drops, recovered like silver, with the rule or rules each fails."""
    minutes = _minutes()
    return bronze.select(
        "fleet",
        "file_name",
        recover_int("VendorID").alias("vendor_id"),
        recover_double("passenger_count").alias("passenger_count"),
        F.col("total_amount"),
        "pickup_datetime",
        "dropoff_datetime",
        minutes.alias("trip_minutes"),
        bad_amount(F.col("total_amount")).alias("bad_amount"),
        bad_minutes(minutes).alias("bad_minutes"),
    ).where(F.col("bad_amount") | F.col("bad_minutes"))


def rescued_key_summary(bronze: DataFrame) -> DataFrame:
    """Per bronze source file, each key found in the rescue column and the rows holding it."""
    return (
        bronze.where(F.col(RESCUE_COLUMN).isNotNull())
        .select("fleet", "file_name", F.explode(F.json_object_keys(RESCUE_COLUMN)).alias("rescued_key"))
        .groupBy("fleet", "file_name", "rescued_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def payment_type_summary(bronze: DataFrame) -> DataFrame:
    """Trips, charged amount and tips per fleet and payment type over all bronze rows."""
    return (
        bronze.groupBy("fleet", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("tip_amount").alias("tip_amount"),
        )
    )


def pickup_zone_counts(bronze: DataFrame) -> DataFrame:
    """Trips and revenue per fleet and pickup zone; a hot zone is combined map-side."""
    return (
        bronze.groupBy("fleet", "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def zone_pair_summary(bronze: DataFrame) -> DataFrame:
    """Trips, mean distance and mean amount per fleet and pickup-dropoff zone pair, outliers included."""
    return (
        bronze.groupBy("fleet", "PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_amount"),
        )
    )


def _pickup_period(bronze: DataFrame, year=REPORT_YEAR, months=REPORT_MONTHS) -> DataFrame:
    lo, hi = months
    p = F.col("pickup_datetime")
    return bronze.where(pickup_window(p, year, lo, hi) & (F.year(p) == year) & F.month(p).between(lo, hi))


def top_pickup_zones_by_month(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones per fleet and pickup month (ties to the lower zone)."""
    counts = (
        _pickup_period(bronze)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("fleet", F.month("pickup_datetime").alias("pickup_month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = top_k_by_group(
        counts, ["fleet", "pickup_month"], [F.col("trips").desc(), F.col("PULocationID").asc()], k
    )
    return ranked.select(
        "fleet", "pickup_month", F.col("rank").cast(T.IntegerType()).alias("rank"), "PULocationID", "trips"
    )


def zone_revenue_by_hour(bronze: DataFrame) -> DataFrame:
    """Trips and revenue per fleet, pickup zone and pickup hour for the report period.

    Shows where and when revenue concentrates; the hot zone is combined on the
    map side like any other key. NULL zones and amounts stay (counted, not summed).
    """
    p = F.col("pickup_datetime")
    return (
        _pickup_period(bronze)
        .groupBy("fleet", "PULocationID", F.hour(p).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def approx_distinct_zone_pairs_by_month(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct zone pairs per fleet and pickup month (HyperLogLog++)."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return (
        _pickup_period(bronze)
        .groupBy("fleet", F.month("pickup_datetime").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("zone_pairs"))
    )


def _positive_trips(bronze: DataFrame) -> DataFrame:
    labels = F.when(F.col("fleet") == "yellow", F.lit("Yellow")).when(F.col("fleet") == "green", F.lit("Green"))
    return bronze.select(
        labels.alias("type"), F.col("total_amount"), _minutes().alias("trip_minutes")
    ).where((F.col("total_amount") > 0) & (F.col("trip_minutes") > 0))


def amount_duration_percentiles(bronze: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p99 and p99.9 of amount and whole-minute duration per fleet.

    One array-valued sketch per column instead of one sketch per percentile.
    """
    trips = _positive_trips(bronze).withColumnRenamed("trip_minutes", "duration")
    return profile_percentiles(trips, ["type"], ["total_amount", "duration"], QUANTILES, accuracy=accuracy)


def exact_percentile_profile(bronze: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p99 and p99.9 of amount and duration per fleet.

    Both measures are stacked into one (type, measure, value) column so a single
    histogram, bucketing and selection pass serves them; whole minutes are exact
    as DOUBLE far beyond any duration.
    """
    trips = _positive_trips(bronze)
    stacked = trips.select(
        "type",
        F.inline(
            F.array(
                F.struct(F.lit("amount").alias("measure"), F.col("total_amount").alias("v")),
                F.struct(F.lit("minutes").alias("measure"), F.col("trip_minutes").cast(T.DoubleType()).alias("v")),
            )
        ),
    )
    q = exact_quantiles(stacked, ["type", "measure"], "v", list(QUANTILES), ["p50", "p99", "p999"])

    def pick(measure, col):
        return F.max(F.when(F.col("measure") == measure, F.col(col)))

    return q.groupBy("type").agg(
        pick("amount", "p50").alias("total_amount_p50"),
        pick("amount", "p99").alias("total_amount_p99"),
        pick("amount", "p999").alias("total_amount_p999"),
        pick("minutes", "p50").cast(T.LongType()).alias("duration_p50"),
        pick("minutes", "p99").cast(T.LongType()).alias("duration_p99"),
        pick("minutes", "p999").cast(T.LongType()).alias("duration_p999"),
    )


def outlier_bounds(profile: DataFrame, margin: float = 1.2) -> DataFrame:
    """Silver bounds chosen from a per-fleet percentile profile.

    The upper bounds cover the largest p99.9 of any fleet times ``margin``,
    rounded up to a round number (amounts to a multiple of 10 dollars, minutes
    to a multiple of 5); the lower bounds exclude free and instantaneous trips
    (1 dollar, 1 minute). Also reports the bounds in force and whether they
    still cover every fleet's p99.9.
    """
    agg = profile.agg(
        F.max("total_amount_p999").alias("amount_p999"),
        F.max("duration_p999").alias("duration_p999"),
    )
    return agg.select(
        F.lit(1.0).alias("amount_lower"),
        (F.ceil(F.col("amount_p999") * margin / 10) * 10).cast(T.DoubleType()).alias("amount_upper"),
        F.lit(1).cast(T.LongType()).alias("minutes_lower"),
        (F.ceil(F.col("duration_p999") * margin / 5) * 5).cast(T.LongType()).alias("minutes_upper"),
        F.col("amount_p999"),
        F.col("duration_p999"),
        F.lit(AMOUNT_BOUNDS[1]).alias("current_amount_upper"),
        F.lit(MINUTE_BOUNDS[1]).cast(T.LongType()).alias("current_minutes_upper"),
        ((F.col("amount_p999") <= AMOUNT_BOUNDS[1]) & (F.col("duration_p999") <= MINUTE_BOUNDS[1])).alias(
            "current_bounds_cover_p999"
        ),
    )


def charge_mismatch(bronze: DataFrame, components: tuple[str, ...], tolerance: float = 0.01) -> DataFrame:
    """Per landing file: trips whose total differs from the sum of its charges by more than ``tolerance``.

    ``bronze`` carries ``fleet``, ``file_name``, ``total_amount`` and the charge
    columns; a NULL charge counts as zero and a NULL total is counted apart.
    """
    charges = None
    for c in components:
        term = F.coalesce(F.col(c), F.lit(0.0))
        charges = term if charges is None else charges + term
    gap = F.abs(F.col("total_amount") - charges)
    return (
        bronze.groupBy("fleet", "file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("total_amount").isNull(), 1)).alias("total_null"),
            F.count(F.when(gap > tolerance, 1)).alias("mismatched"),
            F.max(gap).alias("max_gap"),
        )
    )


def file_row_reconciliation(landed: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts per fleet from landing files through bronze, silver and gold.

    Each input is counted in its own aggregation keyed by fleet (two rows each);
    the four small results are joined.
    """
    def count_by(df, key, name):
        return df.groupBy(key.alias("fleet")).agg(F.count(F.lit(1)).alias(name))

    fleet_of_type = F.when(F.col("type_id") == 1, "yellow").when(F.col("type_id") == 2, "green")
    out = count_by(landed, F.col("fleet"), "landed_rows")
    out = out.join(count_by(bronze, F.col("fleet"), "bronze_rows"), on="fleet", how="full")
    out = out.join(count_by(silver, fleet_of_type, "silver_rows"), on="fleet", how="full")
    out = out.join(count_by(gold, fleet_of_type, "gold_rows"), on="fleet", how="full")
    return out.select(
        "fleet",
        *[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
          for c in ("landed_rows", "bronze_rows", "silver_rows", "gold_rows")],
    )


def rescue_recovery_check(bronze: DataFrame) -> DataFrame:
    """Per landing file, landed vendor and passenger values against silver's recovery of them.

    ``bronze`` is the bronze rows before silver's filters with ``file_name``, and beside them
    the values as the file stores them: ``landed_vendor``, and ``landed_passengers`` as DOUBLE.
    """
    return bronze.groupBy("file_name").agg(
        F.count("landed_vendor").alias("vendor_landed"),
        F.count(recover_int("VendorID")).alias("vendor_recovered"),
        F.count("landed_passengers").alias("passengers_landed"),
        F.count(recover_double("passenger_count")).alias("passengers_recovered"),
        F.sum("landed_passengers").alias("passenger_sum_landed"),
        F.sum(recover_double("passenger_count")).alias("passenger_sum_recovered"),
    )
