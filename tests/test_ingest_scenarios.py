"""Ingestion scenarios: refresh, new files, drift, rewrites, backfills and replays.

Every trip and file here is made up for the test.
"""

from __future__ import annotations

import glob
import json
import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from landing_files import YELLOW_TYPES, drifted, trip, write_file
from tripflow.config import YELLOW
from tripflow.pipeline import Lakehouse, refresh_all_layers, refresh_bronze, refresh_incremental, refresh_streams
from tripflow.sources.landing import base_name
from tripflow.streaming import layers as streams
from tripflow.streaming.ingest import bronze_schema, checkpoint_location, ingest_landing, read_bronze, write_batch

BUSINESS = ["type_id", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime"]


def new_lake():
    base = tempfile.mkdtemp(prefix="ingest-")
    landing = {"yellow": f"{base}/landing/yellow", "green": f"{base}/landing/green"}
    for d in landing.values():
        os.makedirs(d, exist_ok=True)
    return Lakehouse(landing=landing, root=f"{base}/lake", checkpoints=f"{base}/checkpoints")


def month_rows(month: int, n: int = 3, amount: float = 10.0):
    return [trip("tpep", 1, 1, amount + i, f"2023-{month:02d}-0{i + 1} 10:00:00", 600) for i in range(n)]


def ingest_yellow(spark, lake):
    return ingest_landing(spark, YELLOW, lake.landing["yellow"], lake.root, lake.checkpoints)


def yfile(lake, month, types=YELLOW_TYPES, rows=None, mtime=None):
    rows = month_rows(month) if rows is None else rows
    return write_file(f"{lake.landing['yellow']}/yellow_tripdata_2023-{month:02d}.parquet", types, rows, mtime)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_without_new_file_changes_nothing(spark):
    lake = new_lake()
    yfile(lake, 2)
    assert ingest_yellow(spark, lake) == 1
    before = snapshot(read_bronze(spark, lake.root, YELLOW))
    assert ingest_yellow(spark, lake) == 0
    assert snapshot(read_bronze(spark, lake.root, YELLOW)) == before


def test_new_month_appends_only_its_rows(spark):
    lake = new_lake()
    yfile(lake, 2)
    refresh_all_layers(spark, lake)
    first = read_bronze(spark, lake.root, YELLOW).collect()
    yfile(lake, 3, rows=month_rows(3, n=4))
    gold = refresh_all_layers(spark, lake)
    bronze = read_bronze(spark, lake.root, YELLOW)
    assert bronze.count() == 7
    old = bronze.where(F.col("source_file").endswith("2023-02.parquet")).collect()
    assert sorted(tuple(r) for r in old) == sorted(tuple(r) for r in first)
    assert gold.where("trip_month = 3").count() == 4


def test_january_first_or_last_gives_same_types_and_gold(spark):
    results = []
    for order in ((1, 2), (2, 1)):
        lake = new_lake()
        for m in order:
            types = drifted(YELLOW_TYPES) if m == 1 else YELLOW_TYPES
            yfile(lake, m, types=types)
            refresh_all_layers(spark, lake)
        bronze = read_bronze(spark, lake.root, YELLOW)
        gold = refresh_all_layers(spark, lake)
        results.append((bronze.schema.simpleString(), snapshot(gold.select(*BUSINESS))))
    assert results[0] == results[1]
    assert "VendorID:int" in results[0][0] and "passenger_count:bigint" in results[0][0]


def test_extra_missing_and_lower_case_columns(spark):
    lake = new_lake()
    extra = [(n, t) for n, t in YELLOW_TYPES if n != "Airport_fee"]
    extra.insert(18, ("cbd_congestion_fee", YELLOW_TYPES[-1][1]))
    yfile(lake, 6, types=extra, rows=[dict(r, cbd_congestion_fee=0.75) for r in month_rows(6, 1)])
    lower = [(("airport_fee" if n == "Airport_fee" else n), t) for n, t in YELLOW_TYPES]
    yfile(lake, 4, types=lower, rows=[dict(r, airport_fee=1.25) for r in month_rows(4, 1)])
    ingest_yellow(spark, lake)
    bronze = read_bronze(spark, lake.root, YELLOW)
    assert [f.name for f in bronze.schema.fields][:19] == [f.name for f in YELLOW.target_schema.fields]
    june = bronze.where(F.col("source_file").endswith("2023-06.parquet")).collect()[0]
    assert json.loads(june["_rescued_data"]) == {"cbd_congestion_fee": 0.75}
    assert june["Airport_fee"] is None
    april = bronze.where(F.col("source_file").endswith("2023-04.parquet")).collect()[0]
    assert april["Airport_fee"] == 1.25 and april["_rescued_data"] is None


def test_rewritten_file_is_not_read_again_and_old_files_are_ingested(spark):
    lake = new_lake()
    path = yfile(lake, 2)
    ingest_yellow(spark, lake)
    write_file(path, YELLOW_TYPES, month_rows(2, n=5, amount=99.0))
    sixty_days_ago = time.time() - 61 * 86400
    yfile(lake, 3, mtime=sixty_days_ago)
    ingest_yellow(spark, lake)
    bronze = read_bronze(spark, lake.root, YELLOW)
    assert bronze.where(F.col("source_file").endswith("2023-02.parquet")).count() == 3
    assert bronze.where(F.col("source_file").endswith("2023-03.parquet")).count() == 3
    mod = bronze.where(F.col("source_file").endswith("2023-03.parquet")).select(
        F.unix_timestamp("source_file_modified_at")
    ).first()[0]
    assert abs(mod - sixty_days_ago) < 2


def _forget_last_commit(checkpoint: str) -> None:
    commits = sorted(
        (p for p in glob.glob(f"{checkpoint}/commits/*") if os.path.basename(p).isdigit()),
        key=lambda p: int(os.path.basename(p)),
    )
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batch_adds_no_duplicates(spark):
    lake = new_lake()
    yfile(lake, 2)
    ingest_yellow(spark, lake)
    yfile(lake, 3)
    ingest_yellow(spark, lake)
    # Look as if the process died after writing batch 1 but before committing it.
    _forget_last_commit(checkpoint_location(lake.checkpoints, "bronze_yellow"))
    assert ingest_yellow(spark, lake) == 1
    assert read_bronze(spark, lake.root, YELLOW).count() == 6


def test_incremental_and_streams_match_full_rebuild(spark):
    full, incr, strm = new_lake(), new_lake(), new_lake()
    for m in (1, 2, 3):
        for lake in (full, incr, strm):
            types = drifted(YELLOW_TYPES) if m == 1 else YELLOW_TYPES
            yfile(lake, m, types=types)
        refresh_all_layers(spark, full)
        refresh_incremental(spark, incr)
        refresh_streams(spark, strm)
    expected = snapshot(refresh_all_layers(spark, full).select(*BUSINESS))
    got_incr = refresh_incremental(spark, incr)
    assert snapshot(got_incr.select(*BUSINESS)) == expected
    stamps = snapshot(got_incr.select("processed_at", "updated_at"))
    assert snapshot(refresh_incremental(spark, incr).select("processed_at", "updated_at")) == stamps
    silver_stamps = snapshot(streams.silver_append_tables(spark, strm.root).select("processed_at"))
    refresh_streams(spark, strm)
    assert snapshot(streams.silver_append_tables(spark, strm.root).select("processed_at")) == silver_stamps
    assert snapshot(streams.gold_append_table(spark, strm.root).select(*BUSINESS)) == expected
    assert snapshot(streams.silver_append_tables(spark, strm.root).select(*BUSINESS)) == expected
    assert snapshot(spark.table("gold.mv_taxi_tripdata").select(*BUSINESS)) == expected
    revenue = {(r[0], r[1], r[2]): r[3] for r in streams.monthly_revenue_table(spark, strm.root).collect()}
    assert revenue == {("Yellow", 2023, m): 3 for m in (1, 2, 3)}


def test_refresh_bronze_with_monitors_writes_audit_and_alerts(spark):
    from tripflow.streaming import monitors

    lake = new_lake()
    yfile(lake, 1, types=drifted(YELLOW_TYPES, {"Airport_fee": "airport_fee"}))
    yfile(lake, 2)
    refresh_bronze(spark, lake, with_monitors=True)
    refresh_bronze(spark, lake, with_monitors=True)
    audit = monitors.read_file_audit(spark, lake.root).collect()
    assert sorted((r["file_name"], r["rows"]) for r in audit) == [
        ("yellow_tripdata_2023-01.parquet", 3), ("yellow_tripdata_2023-02.parquet", 3)
    ]
    alerts = sorted(
        (r["column_name"], r["issue"]) for r in monitors.read_drift_alerts(spark, lake.root).collect()
    )
    assert alerts == [("Airport_fee", "case"), ("VendorID", "type"), ("passenger_count", "type")]


def test_folder_read_groups_files_by_schema(spark):
    from tripflow.sources.landing import group_by_schema, list_files, read_landing_folder

    lake = new_lake()
    lower = [(("airport_fee" if n == "Airport_fee" else n), t) for n, t in YELLOW_TYPES]
    for m, types in ((1, drifted(YELLOW_TYPES)), (2, YELLOW_TYPES), (3, YELLOW_TYPES), (4, lower), (5, lower)):
        yfile(lake, m, types=types)
    paths = sorted(r["path"] for r in list_files(spark, lake.landing["yellow"]).collect())
    groups = group_by_schema(spark, paths)
    assert sorted(len(g) for g in groups) == [1, 2, 2]
    df = read_landing_folder(spark, lake.landing["yellow"], YELLOW)
    assert df.count() == 15
    assert df.where("_rescued_data IS NOT NULL").count() == 3
    assert df.where("VendorID IS NULL").count() == 3


def test_backlog_split_into_small_batches(spark):
    from dataclasses import replace

    from tripflow.streaming import monitors

    lake = replace(new_lake(), max_files_per_trigger=1)
    for m in (1, 2, 3):
        yfile(lake, m, types=drifted(YELLOW_TYPES) if m == 1 else YELLOW_TYPES)
    done = refresh_bronze(spark, lake, with_monitors=True)
    assert done["yellow"] == 3
    assert read_bronze(spark, lake.root, YELLOW).count() == 9
    audit = monitors.read_file_audit(spark, lake.root).collect()
    assert sorted(r["rows"] for r in audit) == [3, 3, 3]
    assert len({r["file_name"] for r in audit}) == 3


def test_folder_schema_profile_and_drift(spark):
    from tripflow.plans.profiles import folder_drift_report, folder_schema_profile

    lake = new_lake()
    yfile(lake, 1, types=drifted(YELLOW_TYPES, {"Airport_fee": "airport_fee"}))
    yfile(lake, 2)
    profile = folder_schema_profile(spark, lake.landing["yellow"]).collect()
    assert len(profile) == 38
    assert ("yellow_tripdata_2023-01.parquet", 1, "VendorID", "bigint") in [tuple(r) for r in profile]
    drift = sorted((r["file_name"], r["column_name"], r["issue"])
                   for r in folder_drift_report(spark, lake.landing["yellow"], YELLOW).collect())
    assert drift == [
        ("yellow_tripdata_2023-01.parquet", "Airport_fee", "case"),
        ("yellow_tripdata_2023-01.parquet", "VendorID", "type"),
        ("yellow_tripdata_2023-01.parquet", "passenger_count", "type"),
    ]


def test_command_line_refresh(spark, capsys):
    from tripflow.__main__ import main

    lake = new_lake()
    yfile(lake, 1, types=drifted(YELLOW_TYPES))
    yfile(lake, 2)
    args = ["refresh", "--yellow", lake.landing["yellow"], "--green", lake.landing["green"], "--root", lake.root,
            "--checkpoints", lake.checkpoints]
    assert main(args + ["--mode", "full"]) == 0
    assert "Yellow" in capsys.readouterr().out
    assert spark.table("gold.mv_taxi_tripdata").count() == 6
    assert main(args + ["--mode", "full"]) == 0
    assert spark.table("gold.mv_taxi_tripdata").count() == 6


def test_file_names_take_time_in_proportion_to_their_path(spark):
    # A made-up folder name, so long that a search from each of its characters would take minutes.
    paths = spark.range(1).select(F.concat(F.lit("/"), F.repeat(F.lit("f"), 400_000), F.lit("/2023/trips.parquet")).alias("path"))
    started = time.monotonic()
    assert paths.select(base_name("path")).first()[0] == "trips.parquet"
    assert time.monotonic() - started < 20
    others = spark.createDataFrame([("trips.parquet",), ("/landing/",), (None,)], "path string")
    assert [r[0] for r in others.select(base_name("path")).collect()] == ["trips.parquet", "", None]


def test_a_large_batch_is_stored_so_that_many_tasks_can_read_it(spark):
    lake = new_lake()
    numbers = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount")
    made_up = {f.name: F.lit(None).cast(f.dataType) for f in bronze_schema(YELLOW).fields} | {n: F.rand(i) for i, n in enumerate(numbers)}
    rows = spark.range(0, 1_000_000, 1, 1).select(*[c.alias(n) for n, c in made_up.items()])
    (stored,) = glob.glob(f"{write_batch(spark, lake.root, YELLOW, rows, 0)}/*.parquet")
    footer = pq.ParquetFile(stored).metadata
    assert footer.num_rows == 1_000_000 and footer.num_row_groups >= 3


def test_running_totals_keep_their_few_groups_in_few_partitions(spark):
    lake = new_lake()
    yfile(lake, 2)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    refresh_streams(spark, lake)
    for name in ("monthly_revenue", "hourly_passengers", "rejection_counts"):
        assert len(glob.glob(f"{checkpoint_location(lake.checkpoints, name)}/state/0/[0-9]*")) == streams.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
