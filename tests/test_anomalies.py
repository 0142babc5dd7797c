"""Drifted values, misfit fares, trips landed twice and stored summaries, against brute force on made-up trips."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from test_ingest_scenarios import new_lake
from landing_files import YELLOW_TYPES, trip, write_file
from tripflow.corrections import withdraw_file
from tripflow.operators.regression import huber_fits
from tripflow.pipeline import refresh_bronze
from tripflow.plans import anomalies
from tripflow.plans.summaries import percentiles_by_span, update_summaries

NOON = dt.datetime(2023, 3, 1, 12)


def test_drift_is_the_largest_difference_of_shares(spark):
    rng = random.Random(1)
    rows = [(f"f{m}", rng.choice([None, 0.0, 2.5, rng.gauss(m, 3)]), float(rng.randint(0, 4) + m)) for m in (1, 2, 3) for _ in range(300 * m)]
    rows += [("g1", None, 1.0), ("g2", 4.0, None)]
    files = [(f"f{m}", "a", dt.date(2022, 11 + m, 1) if m == 1 else dt.date(2023, m - 1, 1)) for m in (1, 2, 3)]
    files += [("g1", "b", dt.date(2023, 1, 1)), ("g2", "b", dt.date(2023, 2, 1)), ("none", "b", dt.date(2023, 3, 1))]
    values = spark.createDataFrame(rows, "file_name string, x double, y double").repartition(5)
    got = anomalies.value_drift(values, spark.createDataFrame(files, "file_name string, fleet string, data_month date"), ["x", "y"], buckets=7).collect()
    assert len(got) == 12
    before = {"f2": "f1", "f3": "f2", "g2": "g1", "none": "g2"}
    for r in got:
        own, old = ([x["xy".index(r["column_name"]) + 1] for x in rows if x[0] == name] for name in (r["file_name"], before.get(r["file_name"])))
        own, old = ([v for v in side if v is not None] for side in (own, old))
        assert (r["previous_file"], r["value_count"]) == (before.get(r["file_name"]), len(own))
        assert r["previous_count"] == (len(old) if r["previous_file"] else None)
        if not own or not old:
            assert r["distance"] is None
            continue
        share = lambda side, v: sum(x <= v for x in side) / len(side)
        assert math.isclose(r["distance"], max(abs(share(own, v) - share(old, v)) for v in own + old), abs_tol=1e-12)


def test_wrong_fares_hardly_move_the_expected_ones(spark):
    rng = random.Random(2)
    rows = []
    for k in range(3000):
        miles, minutes = rng.uniform(0.3, 30), rng.uniform(2, 80)
        fare = 3 + 2.5 * miles + 0.5 * minutes + rng.gauss(0, 1)
        wrong = k % 50 == 0
        rows.append(("a", k, NOON, NOON + dt.timedelta(minutes=minutes), miles, fare + 70 if wrong else fare))
    odd = [("a", -1, NOON, NOON, 0.0, 500.0), ("a", -2, NOON, NOON, 101.0, 900.0), ("a", -3, NOON, NOON, 1.0, None), ("a", -4, NOON, None, 1.0, 300.0),
           ("b", -5, NOON, NOON, 1.0, 5.0), ("a", -6, NOON, NOON, 1.0, float("nan"))]
    trips = spark.createDataFrame(rows + odd, "fleet string, k int, pickup_datetime timestamp, dropoff_datetime timestamp, trip_distance double, fare_amount double")
    got = anomalies.implausible_fares(trips, ["a", "b", "none"]).collect()
    assert sorted(r["k"] for r in got) == list(range(0, 3000, 50))
    assert all(abs(r["fare_amount"] - r["expected_fare"] - 70) < 6 for r in got)


def test_a_fit_has_no_better_neighbour(spark):
    rng = np.random.default_rng(3)
    x = rng.exponential(5, 400)
    y = 2 + 3 * x + rng.standard_cauchy(400)
    fit = huber_fits(spark.createDataFrame([("a", float(p), float(q)) for p, q in zip(x, y)], "g string, x double, y double"), "g", ["a"], "y", ["x"])["a"]
    loss = lambda w: np.where((r := np.abs(y - w[0] - w[1] * x)) <= 1, r * r / 2, r - 0.5).sum()
    assert all(loss(fit) <= loss(fit + np.array(step)) for step in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3), (1e-3, -1e-3)))


def test_pairs_equal_those_of_comparing_all_trips(spark):
    rng = random.Random(4)
    rows = []
    for k in range(500):
        start = NOON + dt.timedelta(seconds=rng.randint(-200, 200))
        rows.append((rng.choice("ab"), rng.choice([1, 2, None]), rng.choice([7, 8]), 9, start, start + dt.timedelta(seconds=600 + rng.randint(0, 90)),
                     rng.choice([10.0, 10.5, 11.004, 11.5, None]), rng.choice([None, '{"VendorID":"2"}']), f"f{k % 3}"))
    rows += rows[:50]
    names = "fleet string, VendorID int, PULocationID int, DOLocationID int, pickup_datetime timestamp, dropoff_datetime timestamp, total_amount double, _rescued_data string, file_name string"
    got = anomalies.corrected_trip_pairs(spark.createDataFrame(rows, names)).collect()
    trips = {}
    for fleet, vendor, a, b, start, end, amount, rescued, name in rows:
        vendor = vendor or (2 if rescued else None)
        if vendor and amount:
            trips.setdefault((fleet, vendor, a, b, start, end, round(amount * 100)), set()).add(name)
    minute = dt.timedelta(seconds=60)
    expected = {
        (*p, *q[4:], *map(tuple, map(sorted, (trips[p], trips[q])))) for p, q in combinations(sorted(trips), 2)
        if p[:4] == q[:4] and q[4] - p[4] <= minute and abs(q[5] - p[5]) <= minute and abs(q[6] - p[6]) <= 100
    }
    found = [(*r[:6], int(r["first_amount"] * 100), *r[7:9], int(r["second_amount"] * 100), tuple(r["first_files"]), tuple(r["second_files"])) for r in got]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_spans_are_profiled_from_summaries_of_new_files_only(spark):
    rng, lake, amounts = random.Random(5), new_lake(), {}
    for month in (2, 3, 5):
        amounts[month] = [round(rng.lognormvariate(3, 1), 2) for _ in range(701)] + [-3.0, None]
        rows = [trip("tpep", 1, 1, a, f"2023-0{month}-02 10:00:00", 60 * (1 + k % 50)) for k, a in enumerate(amounts[month])]
        write_file(f"{lake.landing['yellow']}/yellow_tripdata_2023-0{month}.parquet", YELLOW_TYPES, rows)
        refresh_bronze(spark, lake)
        assert update_summaries(spark, lake.root) == 1 and update_summaries(spark, lake.root) == 0
    files = spark.createDataFrame([(f"yellow_tripdata_2023-0{m}.parquet", "yellow", dt.date(2023, m, 1)) for m in amounts], "file_name string, fleet string, data_month date")

    def check(months):
        got = {(r["first_month"].month, r["last_month"].month): r for r in percentiles_by_span(spark, lake.root, files).collect()}
        expected = {}
        for a in amounts:
            for b in amounts:
                kept = sorted(v for m in months if a <= m <= b for v in amounts[m] if v and v > 0)
                if a <= b and kept:
                    expected[a, b] = len(kept), *(kept[math.ceil(p * len(kept)) - 1] for p in (0.5, 0.99, 0.999))
        assert {k: (r["trips"], r["total_amount_p50"], r["total_amount_p99"], r["total_amount_p999"]) for k, r in got.items()} == expected
        assert all(r["duration_p50"] in (25, 26) and r["duration_p999"] == 50 for r in got.values())

    check((2, 3, 5))
    withdraw_file(spark, lake, "yellow_tripdata_2023-03.parquet")
    update_summaries(spark, lake.root)
    check((2, 5))
