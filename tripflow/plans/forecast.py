"""A forecast of each zone's hourly pickups from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import shared_dir

ZONE = ["fleet", "PULocationID"]


def _months_before(month: dt.date, n: int) -> dt.date:
    years, rest = divmod(month.year * 12 + month.month - 1 - n, 12)
    return dt.date(years, rest + 1, 1)


def _weeks(first: dt.date, until: dt.date) -> Column:
    """How often the weekday of the row's slot occurs from ``first`` to the day before ``until``."""
    days = [(first + dt.timedelta(d)).weekday() for d in range((until - first).days)]
    return F.get(F.array(*[F.lit(days.count(weekday)) for weekday in range(7)]), F.expr("slot div 24").cast("int"))


def _estimates(trips: str, weeks: Column) -> tuple[Column, Column]:
    """Two estimates of a zone's trips in one hour of the week: from its own trips then, and from its mean and the fleet's week."""
    zone, slot, fleet = (Window.partitionBy("fleet", *more) for more in (["PULocationID"], ["slot"], []))
    shared = F.sum(trips).over(zone) * F.sum(trips).over(slot) / F.nullif(F.sum(trips).over(fleet), F.lit(0)) / weeks
    return F.col(trips) / weeks, F.coalesce(shared, F.lit(0.0))


def pickup_forecast(pickups: DataFrame, month: dt.date, history: int = 4) -> DataFrame:
    """Expected and actual trips of every zone and hour of a month, learned from the ``history`` months before it.

    ``pickups`` has fleet, PULocationID and pickup_datetime; rows with a NULL are left out, and so are zones
    without a pickup in those months. A zone's own mean for an hour of the week rests on few trips, so it is
    mixed with what the zone's mean and the whole fleet's week suggest. The mix is the one that would have
    forecast the last of the months best from those before it. Trips are read once and counted by hour; all else
    works on these counts, whose number depends on zones and hours alone.
    """
    shared_dir(pickups.sparkSession)
    first, last, until = (_months_before(month, n) for n in (history, 1, -1))
    at = F.col("pickup_datetime")
    instant = lambda day: F.lit(day.isoformat()).cast("timestamp")
    hour = F.date_trunc("hour", at).alias("hour_start")
    inside = (at >= instant(first)) & (at < instant(until)) & F.col("PULocationID").isNotNull()
    hourly = pickups.where(inside).groupBy(*ZONE, hour).agg(F.count("*").alias("trips")).checkpoint()

    start = F.col("hour_start")
    slot = (F.weekday(start) * 24 + F.hour(start)).alias("slot")
    known = hourly.where(start < instant(month))
    late = start >= instant(last)
    sums = known.groupBy(*ZONE, slot).agg(
        F.sum("trips").alias("all"), F.sum(F.when(late, 0).otherwise(F.col("trips"))).alias("early"), F.sum(F.when(late, F.col("trips")).otherwise(0)).alias("late")
    )
    cells = known.select(*ZONE).distinct().select(*ZONE, F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    cells = cells.join(sums, [*ZONE, "slot"], "left").fillna(0, ["all", "early", "late"])

    # Squared errors of the last month are smallest where this line's slope in the mix is zero.
    own, shared = _estimates("early", _weeks(first, last))
    tried = cells.select("fleet", (own - shared).alias("gap"), own.alias("own"), "late", _weeks(last, month).alias("weeks"))
    mix = tried.groupBy("fleet").agg(
        (F.sum(F.col("gap") * (F.col("own") * F.col("weeks") - F.col("late"))) / F.nullif(F.sum(F.col("gap") ** 2 * F.col("weeks")), F.lit(0.0))).alias("mix")
    ).select("fleet", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("mix", F.lit(0.0)))).alias("mix"))

    own, shared = _estimates("all", _weeks(first, month))
    expected = cells.select(*ZONE, "slot", own.alias("own"), shared.alias("shared")).join(mix, "fleet").select(
        *ZONE, "slot", (F.col("own") + F.col("mix") * (F.col("shared") - F.col("own"))).alias("expected_trips")
    )
    hours = F.explode(F.sequence(instant(month), instant(until) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    hours = pickups.sparkSession.range(1).select(hours.alias("hour_start")).select("hour_start", slot)
    return expected.join(hours, "slot").join(hourly, [*ZONE, "hour_start"], "left").select(
        *ZONE, "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), "expected_trips"
    )
