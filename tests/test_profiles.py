"""Profiles and quality reports against brute force over the landed tables (pandas, pyarrow)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tripflow.plans import jobs

TRIP_TABLES = {
    "yellow": ["yellow_trips", "yellow_trips_jan", "yellow_trips_jun"],
    "green": ["green_trips", "green_trips_jan"],
}


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frames(folder):
    for fleet, names in TRIP_TABLES.items():
        for name in names:
            yield fleet, name, pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def rows_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, 0 if v is None else v) for v in t))


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_numeric_profile(spark, scale):
    folder = folder_of(scale)
    got = {(r["fleet"], r["scope"], r["column_name"]): r for r in jobs.numeric_profile(spark, folder).collect()}
    assert len(got) == 8
    for fleet in TRIP_TABLES:
        parts = [df.assign(_jan=df["file_name"].str.endswith("2023-01.parquet"))
                 for f, _, df in frames(folder) if f == fleet]
        all_rows = pd.concat(parts)
        for scope, rows in (("folder", all_rows), ("january", all_rows[all_rows["_jan"]])):
            for col in ("passenger_count", "total_amount"):
                v = rows[col].dropna().astype(float)
                r = got[(fleet, scope, col)]
                assert r["count"] == len(v)
                assert close(r["mean"], v.mean() if len(v) else None, 1e-9)
                assert close(r["stddev"], v.std(ddof=1) if len(v) > 1 else None, 1e-6)
                assert close(r["min"], v.min() if len(v) else None)
                assert close(r["max"], v.max() if len(v) else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_profiles_and_inventory(spark, scale):
    folder = folder_of(scale)
    expect_schema = set()
    expect_nulls = {}
    expect_rows = {}
    for fleet, name, df in frames(folder):
        arrow = pq.read_schema(os.path.join(folder, f"{name}.parquet"))
        cols = [f.name for f in arrow if f.name != "file_name"]
        for file_name, part in df.groupby("file_name"):
            expect_rows[file_name] = expect_rows.get(file_name, 0) + len(part)
            for i, c in enumerate(cols):
                expect_schema.add((file_name, i + 1, c))
                expect_nulls[(file_name, c)] = expect_nulls.get((file_name, c), 0) + int(part[c].isna().sum())
    got_schema = {(r[0], r[1], r[2]) for r in jobs.landing_schema_profile(spark, folder).collect()}
    assert got_schema == expect_schema
    types = {(r["file_name"], r["column_name"]): r["data_type"] for r in jobs.landing_schema_profile(spark, folder).collect()}
    assert types[("yellow_tripdata_2023-01.parquet", "VendorID")] == "bigint"
    got_nulls = {(r["file_name"], r["column_name"]): r["nulls"] for r in jobs.null_profile_by_file(spark, folder).collect()}
    assert got_nulls == expect_nulls
    inv = {r["file_name"]: r for r in jobs.landing_file_inventory(spark, folder).collect()}
    assert len(inv) == 11
    for file_name, n in expect_rows.items():
        assert inv[file_name]["rows"] == n
    assert inv["yellow_tripdata_2023-06.parquet"]["columns"] == 19


def test_schema_drift_report(spark):
    got = sorted(tuple(r) for r in jobs.schema_drift_report(spark, folder_of("sf0.01")).collect())
    assert got == sorted([
        ("yellow", "yellow_tripdata_2023-01.parquet", "VendorID", "type", "bigint", "int"),
        ("yellow", "yellow_tripdata_2023-01.parquet", "passenger_count", "type", "double", "bigint"),
        ("yellow", "yellow_tripdata_2023-01.parquet", "Airport_fee", "case", "double", "double"),
        ("yellow", "yellow_tripdata_2023-06.parquet", "Airport_fee", "missing", None, "double"),
        ("yellow", "yellow_tripdata_2023-06.parquet", "cbd_congestion_fee", "extra", "double", None),
        ("green", "green_tripdata_2023-01.parquet", "VendorID", "type", "bigint", "int"),
        ("green", "green_tripdata_2023-01.parquet", "passenger_count", "type", "double", "bigint"),
    ])


def _rank_ok(values, q, p, tol):
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    target = math.ceil(p * n)
    lo = np.searchsorted(vals, q, side="left") + 1
    hi = np.searchsorted(vals, q, side="right")
    return q in vals and lo - tol * n <= target <= hi + tol * n


def test_approximate_percentiles_are_within_rank_tolerance(spark):
    folder = folder_of("sf0.01")
    bronze = jobs.bronze_both(spark, folder).selectExpr(
        "fleet", "total_amount", "timestampdiff(MINUTE, pickup_datetime, dropoff_datetime) AS m"
    ).where("total_amount > 0 AND m > 0").toPandas()
    got = {r["type"]: r for r in jobs.amount_duration_percentiles(spark, folder).collect()}
    for fleet, label in (("yellow", "Yellow"), ("green", "Green")):
        part = bronze[bronze["fleet"] == fleet]
        for col, src in (("total_amount", "total_amount"), ("duration", "m")):
            for p, suffix in ((0.5, "p50"), (0.99, "p99"), (0.999, "p999")):
                assert _rank_ok(part[src], got[label][f"{col}_{suffix}"], p, 0.001), (fleet, col, p)


def test_approx_distinct_zone_pairs_within_five_percent(spark):
    folder = folder_of("sf0.01")
    got = jobs.approx_distinct_zone_pairs_by_month(spark, folder).collect()
    exact = jobs.bronze_both(spark, folder).where(
        "year(pickup_datetime) = 2023 AND month(pickup_datetime) BETWEEN 1 AND 5"
    ).selectExpr("fleet", "month(pickup_datetime) AS m").groupBy("fleet", "m").count().collect()
    trips = {(r[0], r[1]): r[2] for r in exact}
    pairs = {
        (r[0], r[1]): r[2]
        for r in jobs.bronze_both(spark, folder)
        .where("year(pickup_datetime) = 2023 AND month(pickup_datetime) BETWEEN 1 AND 5")
        .where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
        .selectExpr("fleet", "month(pickup_datetime) AS m", "PULocationID", "DOLocationID")
        .distinct().groupBy("fleet", "m").count().collect()
    }
    assert len(got) == len(trips)
    for r in got:
        key = (r["fleet"], r["pickup_month"])
        assert r["trips"] == trips[key]
        assert abs(r["zone_pairs"] - pairs[key]) <= 0.05 * pairs[key]


def test_rejections_quarantine_and_recovery_laws(spark):
    folder = folder_of("sf0.01")
    summary = {r["file_name"]: r for r in jobs.silver_rejection_summary(spark, folder).collect()}
    rejected = jobs.silver_reject_rows(spark, folder)
    per_file = {r[0]: r[1] for r in rejected.groupBy("file_name").count().collect()}
    for f, r in summary.items():
        assert r["silver_rows"] + per_file.get(f, 0) == r["bronze_rows"]
    assert rejected.where("NOT bad_amount AND NOT bad_minutes").count() == 0
    check = jobs.rescue_recovery_check(spark, folder).collect()
    assert len(check) == 11
    for r in check:
        assert r["vendor_landed"] == r["vendor_recovered"]
        assert r["passengers_landed"] == r["passengers_recovered"]
        assert close(r["passenger_sum_landed"], r["passenger_sum_recovered"])
    keys = {(r["file_name"], r["rescued_key"]) for r in jobs.rescued_key_summary(spark, folder).collect()}
    assert ("yellow_tripdata_2023-01.parquet", "VendorID") in keys
    assert ("yellow_tripdata_2023-06.parquet", "cbd_congestion_fee") in keys
    assert all(not k[0].startswith("green_tripdata_2023-02") for k in keys)


def test_reconciliation_and_export(spark):
    folder = folder_of("sf0.001")
    rec = {r["fleet"]: r for r in jobs.file_row_reconciliation(spark, folder).collect()}
    for r in rec.values():
        assert r["landed_rows"] == r["bronze_rows"] and r["silver_rows"] == r["gold_rows"]
    gold = jobs.gold(spark, folder)
    exported = jobs.gold_monthly_export(spark, folder)
    assert exported.columns == gold.columns
    business = [c for c in gold.columns if c not in ("ingestion_at", "processed_at", "updated_at")]
    assert rows_sorted(exported.select(*business)) == rows_sorted(gold.select(*business))
    plan = exported.where("trip_year = 2023 AND trip_month = 5")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_build_jobs_keep_comments(spark):
    folder = folder_of("sf0.001")
    gold = jobs.gold_trips_build(spark, folder)
    assert gold.count() == jobs.gold(spark, folder).count()
    cols = {c.name: c.description for c in spark.catalog.listColumns("gold.mv_taxi_tripdata")}
    assert all(cols[c] for c in gold.columns)
    assert spark.catalog.getTable("gold.mv_taxi_tripdata").description
    jobs.gold_trips_build(spark, folder)
    assert spark.catalog.getTable("silver.mv_yellow_taxi_tripdata").description


def test_outlier_bounds_cover_p999(spark):
    row = jobs.outlier_bound_selection(spark, folder_of("sf0.01")).collect()[0]
    assert row["amount_upper"] >= row["amount_p999"] and row["minutes_upper"] >= row["duration_p999"]


def test_approx_gold_percentiles_within_rank_tolerance(spark):
    folder = folder_of("sf0.01")
    gold = jobs.gold(spark, folder).where("trip_year = 2023 AND trip_month BETWEEN 1 AND 5").select(
        "type_name", "trip_month", "trip_hour", "total_amount"
    ).toPandas()
    may = gold[gold["trip_month"] == 5]
    for r in jobs.approx_median_amount_by_hour(spark, folder).collect():
        part = may[may["trip_hour"] == r["trip_hour"]]["total_amount"]
        assert r["trips"] == len(part)
        assert _rank_ok(part, r["median_amount"], 0.5, 0.01)
    for r in jobs.approx_amount_percentiles_by_month(spark, folder).collect():
        part = gold[(gold["type_name"] == r["type_name"]) & (gold["trip_month"] == r["trip_month"])]["total_amount"]
        assert r["trips"] == len(part)
        for p, col in ((0.5, "amount_p50"), (0.9, "amount_p90"), (0.99, "amount_p99")):
            assert _rank_ok(part, r[col], p, 0.001), (r["type_name"], r["trip_month"], p)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rescued_keys_match_parsed_json(spark, scale):
    import json

    folder = folder_of(scale)
    expected = {}
    for r in jobs.bronze_both(spark, folder).where("_rescued_data IS NOT NULL").select(
        "file_name", "_rescued_data"
    ).collect():
        for key in json.loads(r["_rescued_data"]):
            expected[(r["file_name"], key)] = expected.get((r["file_name"], key), 0) + 1
    got = {(r["file_name"], r["rescued_key"]): r["rows"] for r in jobs.rescued_key_summary(spark, folder).collect()}
    assert got == expected
