"""Refreshes over damaged, oddly named and changing landing files. Every trip and file is made up here."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from landing_files import YELLOW_TYPES, trip, write_file
from test_ingest_scenarios import BUSINESS, ingest_yellow, new_lake, snapshot, yfile
from tripflow.config import YELLOW
from tripflow.operators.rescue import conform_to_target
from tripflow.pipeline import refresh_all_layers, refresh_incremental, refresh_streams
from tripflow.plans import jobs, reports
from tripflow.streaming.ingest import bronze_location, read_bronze
from tripflow.tables import overwrite_table, publish_version, read_table

GOLD = "gold.mv_taxi_tripdata"


def test_damaged_bronze_stops_the_refresh_and_keeps_silver_and_gold(spark):
    lake = new_lake()
    yfile(lake, 2)
    before = snapshot(refresh_all_layers(spark, lake).select(*BUSINESS))
    part = glob.glob(f"{bronze_location(lake.root, YELLOW)}/_batch_id=0/part-*.parquet")[0]
    os.truncate(part, os.path.getsize(part) // 2)
    with pytest.raises(Exception):
        refresh_all_layers(spark, lake)
    assert snapshot(read_table(spark, GOLD).select(*BUSINESS)) == before
    assert spark.table(YELLOW.silver_table).count() == len(before)


def test_an_empty_result_replaces_the_old_one(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2)], "x int, y int")
    assert overwrite_table(spark, rows, "gold.made_up", str(tmp_path), partition_by=("y",)).count() == 1
    assert overwrite_table(spark, rows.where("x > 1"), "gold.made_up", str(tmp_path), partition_by=("y",)).count() == 0


def test_a_missing_trip_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="yellow_trips"):
        jobs.avg_monthly_revenue(spark, str(tmp_path)).collect()


def test_refresh_styles_alternate_on_one_lake(spark):
    lake = new_lake()
    for month, refresh in enumerate((refresh_incremental, refresh_streams, refresh_all_layers, refresh_streams, refresh_incremental), 1):
        yfile(lake, month)
        refresh(spark, lake)
        assert read_table(spark, GOLD).count() == 3 * month
    assert snapshot(read_table(spark, GOLD).select(*BUSINESS)) == snapshot(refresh_all_layers(spark, lake).select(*BUSINESS))
    assert spark.table("gold.stream_monthly_revenue").agg(F.sum("trips")).first()[0] == 12


def test_rescue_keeps_microseconds_and_whole_amounts(spark):
    df = spark.sql("SELECT 12 AS total_amount, TIMESTAMP '2023-01-01 00:00:00.123456' AS VendorID")
    row = conform_to_target(df, YELLOW.target_schema).first()
    assert row["total_amount"] == 12.0 and "00:00:00.123456" in json.loads(row["_rescued_data"])["VendorID"]


def test_any_file_name_is_ingested_once_and_spelt_as_it_is(spark):
    lake = new_lake()
    names = ["a (1).parquet", "b+c.parquet", "d%20e.parquet", "f[1].parquet"]
    for name in names:
        rows = [trip("tpep", 1, 1, 10.0, "2023-02-01 10:00:00", 600)]
        write_file(f"{lake.landing['yellow']}/{name}", YELLOW_TYPES, rows)
        ingest_yellow(spark, lake)
    found = sorted(r["source_file"].rsplit("/", 1)[-1] for r in read_bronze(spark, lake.root, YELLOW).collect())
    assert found == names


def test_peaks_equal_counting_at_every_pickup(spark):
    times = [("10:50:00", "11:20:00"), ("11:20:00", "11:30:00"), ("11:00:00", "12:10:00"), ("11:05:00", "11:06:00"), ("23:50:00", "24:10:00")]
    moment = lambda t: f"timestamp '2023-02-01 00:00:00' + interval {int(t[:2]) * 60 + int(t[3:5])} minute"
    gold = spark.sql(" UNION ALL ".join(f"SELECT 'Yellow' type_name, {moment(a)} pickup_datetime, {moment(b)} dropoff_datetime" for a, b in times))
    rows = {str(r["trip_date"]): (r["peak_trips"], str(r["peak_at"])) for r in reports.peak_trips_in_progress(gold).collect()}
    assert rows == {"2023-02-01": (3, "2023-02-01 11:05:00"), "2023-02-02": (1, "2023-02-02 00:00:00")}


def test_partitioned_tables_are_written_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    """Spark sorts a task's rows by folder unless it may hold several files open."""
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen.append((path, int(spark.conf.get(key))))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(key)
    path = publish_version(spark.range(9).selectExpr("id", "id % 3 AS part"), str(tmp_path), ("part",))
    assert dict(seen)[path] >= 3 and spark.conf.get(key) == before
    assert spark.read.parquet(path).count() == 9
