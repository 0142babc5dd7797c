"""Silver and gold transformations, as plain DataFrame-to-DataFrame functions.

Silver recovers the two values the drifted files rescue (vendor and passenger
count), renames the fleet's time columns to the shared schema and drops
implausible amounts and durations. Gold unions the fleets and adds the fleet
and vendor names and the pickup calendar fields. Neither joins nor shuffles:
both are narrow projections and filters that Catalyst fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import AMOUNT_BOUNDS, MINUTE_BOUNDS, Fleet
from tripflow.functions.scalar import (
    calendar_parts,
    decode_type,
    decode_vendor,
    minutes_between,
    recover_double,
    recover_int,
)

SILVER_COLUMNS = (
    "type_id",
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "ingestion_at",
    "processed_at",
)

GOLD_COLUMNS = (
    "type_id",
    "type_name",
    "vendor_id",
    "vendor_name",
    "passenger_count",
    "total_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_year",
    "trip_month",
    "trip_day",
    "trip_hour",
    "ingestion_at",
    "processed_at",
    "updated_at",
)


def amount_ok(amount: Column, bounds=AMOUNT_BOUNDS) -> Column:
    """The silver amount rule; NULL fails (the result is NULL, which a filter drops)."""
    return amount.between(bounds[0], bounds[1])


def minutes_ok(minutes: Column, bounds=MINUTE_BOUNDS) -> Column:
    """The silver duration rule on whole minutes; NULL fails."""
    return minutes.between(bounds[0], bounds[1])


def bad_amount(amount: Column, bounds=AMOUNT_BOUNDS) -> Column:
    """True when the amount rule fails, NULL operand included; never NULL."""
    return F.coalesce(~amount_ok(amount, bounds), F.lit(True))


def bad_minutes(minutes: Column, bounds=MINUTE_BOUNDS) -> Column:
    return F.coalesce(~minutes_ok(minutes, bounds), F.lit(True))


def silver_projection(fleet: Fleet, processed_at: Column | None = None) -> list[Column]:
    """Columns of the shared silver schema computed from a bronze row."""
    processed_at = F.current_timestamp() if processed_at is None else processed_at
    return [
        F.lit(fleet.type_id).cast(T.IntegerType()).alias("type_id"),
        recover_int("VendorID").alias("vendor_id"),
        recover_double("passenger_count").alias("passenger_count"),
        F.col("total_amount").cast(T.DoubleType()).alias("total_amount"),
        F.col(fleet.pickup_column).alias("pickup_datetime"),
        F.col(fleet.dropoff_column).alias("dropoff_datetime"),
        F.col("ingestion_at"),
        processed_at.alias("processed_at"),
    ]


def silver_keep(fleet: Fleet, amount_bounds=AMOUNT_BOUNDS, minute_bounds=MINUTE_BOUNDS) -> Column:
    """The silver rules stated on bronze columns, so the amount test reaches the scan."""
    return amount_ok(F.col("total_amount"), amount_bounds) & minutes_ok(
        minutes_between(fleet.pickup_column, fleet.dropoff_column), minute_bounds
    )


def silver_rows(
    bronze: DataFrame,
    fleet: Fleet,
    processed_at: Column | None = None,
    amount_bounds=AMOUNT_BOUNDS,
    minute_bounds=MINUTE_BOUNDS,
) -> DataFrame:
    """Bronze rows of one fleet that pass both rules, in the shared silver schema.

    Repeated rows are kept; zero, NULL or large passenger counts stay.
    """
    return bronze.where(silver_keep(fleet, amount_bounds, minute_bounds)).select(
        *silver_projection(fleet, processed_at)
    )


def gold_rows(*silvers: DataFrame, updated_at: Column | None = None, by_month: bool = False) -> DataFrame:
    """Union the silver tables (keeping repeats) and enrich them for reporting; ``by_month`` gathers them to be stored by month."""
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    union = None
    for s in silvers:
        s = s.select(*SILVER_COLUMNS)
        union = s if union is None else union.unionByName(s)
    return enrich_gold(gather_months(union) if by_month else union, updated_at)


def gather_months(silver: DataFrame, *more: str) -> DataFrame:
    """The same rows, those of one pickup month (and value of ``more``) in few tasks, as gold is stored.

    Done before gold's other columns are added, this moves about half as much data between tasks.
    """
    months = {name: part for name, part in calendar_parts("pickup_datetime").items() if name in ("trip_year", "trip_month")}
    return silver.withColumns(months).hint("rebalance", *months, *more).drop(*months)


def enrich_gold(silver: DataFrame, updated_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add fleet and vendor names and pickup calendar fields; ``keep`` columns are carried last."""
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    cal = calendar_parts("pickup_datetime")
    return silver.select(
        "type_id",
        decode_type("type_id").alias("type_name"),
        "vendor_id",
        decode_vendor("vendor_id").alias("vendor_name"),
        "passenger_count",
        "total_amount",
        "pickup_datetime",
        "dropoff_datetime",
        *[c.alias(n) for n, c in cal.items()],
        "ingestion_at",
        "processed_at",
        updated_at.alias("updated_at"),
        *keep,
    )


def trip_minutes(pickup="pickup_datetime", dropoff="dropoff_datetime") -> Column:
    return minutes_between(pickup, dropoff)
