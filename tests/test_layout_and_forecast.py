"""Reads of rearranged bronze tables and forecast pickups, against plain counts. Every trip is made up here."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from landing_files import YELLOW_TYPES, trip
from test_ingest_scenarios import new_lake, yfile
from tripflow.config import YELLOW
from tripflow.layout import arrange_bronze, rows_read_by_filter
from tripflow.pipeline import refresh_bronze
from tripflow.plans.forecast import pickup_forecast
from tripflow.streaming.ingest import bronze_location, bronze_log, read_bronze

PICKUP = "tpep_pickup_datetime"


def test_filters_on_date_or_zone_read_few_rows_after_rearranging(spark):
    rng, lake = random.Random(5), new_lake()
    days = ["2003-01-01", "2024-11-30", *[f"2023-03-{d:02d}" for d in range(1, 32)] * 20]
    trips = []
    for k in range(12_000):
        zone = 132 if k % 3 == 0 else None if k % 50 == 1 else rng.randint(1, 265)
        at = None if k % 11 == 0 else f"{rng.choice(days)} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
        trips.append(trip("tpep", 1, 1, 10.0, at, 600, PULocationID=zone))
    yfile(lake, 3, rows=trips + trips[:9])
    refresh_bronze(spark, lake)
    hashes = lambda: Counter(r[0] for r in read_bronze(spark, lake.root, YELLOW).select(F.xxhash64("*")).collect())
    before = hashes()
    arrange_bronze(spark, lake, YELLOW)
    assert hashes() == before

    batch, = bronze_log(spark, lake.root, YELLOW).batches
    blocks = []
    for path in glob.glob(f"{bronze_location(lake.root, YELLOW)}/_batch_id={batch}/*.parquet"):
        file = pq.ParquetFile(path)
        blocks += [file.read_row_group(i, [PICKUP, "PULocationID"]).to_pylist() for i in range(file.num_row_groups)]
    assert sum(map(len, blocks)) == len(trips) + 9
    expected = {}
    for column, value in (("pickup_date", lambda r: r[PICKUP] and r[PICKUP].date()), ("PULocationID", lambda r: r["PULocationID"])):
        held = [[v for v in map(value, block) if v is not None] for block in blocks]
        for v, n in Counter(v for block in held for v in block).items():
            expected[column, str(v)] = n, sum(len(b) for b, own in zip(blocks, held) if own and min(own) <= v <= max(own))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rows_read_by_filter(spark, lake.root, YELLOW).collect()}
    assert got == expected
    assert max(read - rows for rows, read in got.values()) <= len(trips) / 4

    yfile(lake, 4, types=YELLOW_TYPES)
    assert refresh_bronze(spark, lake)["yellow"] == 1
    assert sum((hashes() - before).values()) == 3


def plain_forecast(trips, zones, early, late):
    """Expected trips by zone and hour of the week, with loops over every hour."""
    slot = lambda t: t.weekday() * 24 + t.hour

    def estimates(hours):
        n = Counter((z, slot(t)) for z, t in trips if t in hours)
        weeks, total = Counter(map(slot, hours)), sum(n.values())
        own = {(z, s): n[z, s] / weeks[s] for z in zones for s in range(168)}
        by_zone, by_slot = Counter(), Counter()
        for (z, s), k in n.items():
            by_zone[z] += k
            by_slot[s] += k
        return own, {(z, s): by_zone[z] * by_slot[s] / total / weeks[s] if total else 0.0 for z, s in own}

    own, shared = estimates(early)
    seen, up, down = Counter(trips), 0.0, 0.0
    for z in zones:
        for t in late:
            gap = own[z, slot(t)] - shared[z, slot(t)]
            up += gap * (own[z, slot(t)] - seen[z, t])
            down += gap * gap
    mix = min(1.0, max(0.0, up / down)) if down else 0.0
    own, shared = estimates(early | late)
    return {key: own[key] + mix * (shared[key] - own[key]) for key in own}


def test_forecast_pickups_follow_from_the_months_before(spark):
    rng = random.Random(6)
    hours = lambda a, b: {a + dt.timedelta(hours=h) for h in range(int((b - a).total_seconds() // 3600))}
    january, april, may, june = (dt.datetime(2023, m, 1) for m in (1, 4, 5, 6))
    early, late = hours(january, april), hours(april, may)
    learned = [("a", rng.choice([1, 1, 1, 2, 3]), rng.choice(sorted(early | late))) for _ in range(4000)]
    learned = [r for r in learned if r[2].hour > 5 or rng.random() < 0.2] + [("b", 7, may - dt.timedelta(hours=1))]
    later = [("a", 1, may), ("a", 1, may), ("a", 9, may), ("b", 7, june - dt.timedelta(hours=1)), ("b", 7, june), ("a", 2, january - dt.timedelta(hours=1))]
    odd = [("a", None, april), ("a", 1, None)]

    def forecast(rows):
        rows = [(f, z, t and t + dt.timedelta(minutes=59, seconds=59)) for f, z, t in rows]
        df = spark.createDataFrame(rows, "fleet string, PULocationID int, pickup_datetime timestamp")
        return {tuple(r)[:3]: (r["trips"], r["expected_trips"]) for r in pickup_forecast(df, may.date()).collect()}

    got = forecast(learned + later + odd)
    assert len(got) == 4 * 744
    actual = Counter(later)
    for fleet, zones in (("a", [1, 2, 3]), ("b", [7])):
        expected = plain_forecast([(z, t) for f, z, t in learned if f == fleet], zones, early, late)
        for z in zones:
            for t in hours(may, june):
                trips, value = got[fleet, z, t]
                assert trips == actual[fleet, z, t] and math.isclose(value, expected[z, t.weekday() * 24 + t.hour], abs_tol=1e-9)
    assert {k: v[1] for k, v in forecast(learned).items()} == {k: v[1] for k, v in got.items()}
    assert forecast([]) == {}
