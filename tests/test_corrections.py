"""Damaged uploads and corrections of bronze, followed through silver and gold. Every trip and file is made up here."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landing_files import YELLOW_TYPES, write_file
from test_ingest_scenarios import BUSINESS, _forget_last_commit, ingest_yellow, month_rows, new_lake, snapshot, yfile
from tripflow.config import YELLOW
from tripflow.corrections import add_rescued_column, release_file, replace_file, withdraw_file
from tripflow.pipeline import refresh_all_layers, refresh_bronze, refresh_incremental, refresh_streams
from tripflow.sources.landing import base_name
from tripflow.streaming import ingest, layers as streams
from tripflow.streaming.copies import leave_out_copies
from tripflow.streaming.ingest import bronze_log, checkpoint_location, read_bronze
from tripflow.streaming.screening import file_verdicts
from tripflow.tables import read_table

GOLD = "gold.mv_taxi_tripdata"
STYLES = [refresh_all_layers, refresh_incremental, refresh_streams]
MARCH = "yellow_tripdata_2023-03.parquet"


def rows_by_month(spark, lake):
    rows = read_bronze(spark, lake.root, YELLOW).groupBy(base_name("source_file").substr(17, 7)).count().collect()
    return {name[-2:]: n for name, n in rows}


def business(spark):
    return snapshot(read_table(spark, GOLD).select(*BUSINESS))


def test_a_damaged_upload_waits_while_the_others_are_ingested(spark):
    lake = new_lake()
    for month in (2, 3):
        yfile(lake, month)
    path = f"{lake.landing['yellow']}/{MARCH}"
    whole = open(path, "rb").read()
    open(path, "wb").write(whole[: len(whole) // 2])
    pages = yfile(lake, 5, rows=month_rows(5, 9) * 99)  # its footer is whole
    data = bytearray(open(pages, "rb").read())
    data[4:200] = bytes(196)
    open(pages, "wb").write(data)

    refresh_incremental(spark, lake)
    assert rows_by_month(spark, lake) == {"02": 3}
    assert len(bronze_log(spark, lake.root, YELLOW).files_that_are("damaged")) == 2
    open(path, "wb").write(whole)
    refresh_incremental(spark, lake)
    assert rows_by_month(spark, lake) == {"02": 3, "03": 3} and len(business(spark)) == 6
    # A replay of the first batch finds the file whole, but it came with another batch.
    _forget_last_commit(checkpoint_location(lake.checkpoints, "bronze_yellow"))
    ingest_yellow(spark, lake)
    assert rows_by_month(spark, lake) == {"02": 3, "03": 3}
    assert bronze_log(spark, lake.root, YELLOW).files_that_are("damaged") == ["yellow_tripdata_2023-05.parquet"]


@pytest.mark.parametrize("refresh", STYLES)
def test_withdrawing_and_replacing_a_file_reaches_gold(spark, refresh):
    lake = new_lake()
    yfile(lake, 2)
    yfile(lake, 3)
    # The same trips as in March, in another file of the same batch.
    write_file(f"{lake.landing['yellow']}/yellow_tripdata_2023-08.parquet", YELLOW_TYPES, month_rows(3))
    refresh(spark, lake)
    before = Counter(business(spark))
    stamps = snapshot(read_bronze(spark, lake.root, YELLOW).where(base_name("source_file") != MARCH))

    assert withdraw_file(spark, lake, MARCH)
    assert not withdraw_file(spark, lake, MARCH) and not withdraw_file(spark, lake, "never_there.parquet")
    refresh(spark, lake)
    assert snapshot(read_bronze(spark, lake.root, YELLOW)) == snapshot(read_table(spark, YELLOW.bronze_table)) == stamps
    march = [row for row in before if row[4].month == 3]
    after = Counter(business(spark))
    assert len(march) == 3 and before - after == Counter(march) and sum(after.values()) == 6
    assert spark.table(YELLOW.silver_table).count() == 6
    if refresh is refresh_streams:
        assert {r["trip_month"]: r["trips"] for r in spark.table("gold.stream_monthly_revenue").collect()} == {2: 3, 3: 3}

    yfile(lake, 3, rows=month_rows(3, amount=11.0))
    for _ in range(2):
        replace_file(spark, lake, YELLOW, MARCH)
    refresh(spark, lake)
    assert Counter(r[3] for r in business(spark)) == Counter([10, 11, 12, 10, 11, 12, 11, 12, 13])
    kept = read_bronze(spark, lake.root, YELLOW).where(base_name("source_file") != MARCH)
    assert snapshot(kept) == stamps
    assert read_table(spark, GOLD).where("NOT (ingestion_at <= processed_at AND processed_at <= updated_at)").count() == 0


def test_replacing_a_large_file_rewrites_no_other_batch(spark, monkeypatch):
    monkeypatch.setattr(ingest, "BATCH_BYTES", 1)  # every file counts as a large one
    lake = new_lake()
    for month in (2, 3, 4):
        yfile(lake, month)
    refresh_all_layers(spark, lake)
    before = bronze_log(spark, lake.root, YELLOW).batches
    yfile(lake, 3, rows=month_rows(3, amount=11.0))
    replace_file(spark, lake, YELLOW, MARCH)
    after = bronze_log(spark, lake.root, YELLOW).batches
    assert len(before) == len(after) == 3 and len(before & after) == 2
    refresh_all_layers(spark, lake)
    assert Counter(r[3] for r in business(spark)) == Counter([10, 11, 12, 11, 12, 13, 10, 11, 12])


@pytest.mark.parametrize("refresh", STYLES)
def test_a_suspect_file_is_held_until_it_is_released(spark, refresh):
    lake = replace(new_lake(), most_failing=0.2)
    bad = lambda month, n, of: month_rows(month, of - n) + month_rows(month, n, amount=1000.0)
    yfile(lake, 2, rows=bad(2, 1, 5))  # exactly a fifth fails
    yfile(lake, 3, rows=bad(3, 2, 9))
    yfile(lake, 4, rows=[r | {"total_amount": None} for r in month_rows(4, 1)] + month_rows(4))
    refresh(spark, lake)
    assert read_bronze(spark, lake.root, YELLOW).count() == read_table(spark, YELLOW.bronze_table).count() == 18
    verdicts = lambda: {r["file_name"][-10:-8]: tuple(r)[2:] for r in file_verdicts(spark, lake.root, lake.fleets).collect()}
    assert verdicts() == {"02": (5, 1, False), "03": (9, 2, True), "04": (4, 1, True)}
    months = lambda: Counter(r[4].month for r in business(spark))
    assert months() == {2: 4}

    # Later files, corrections and refreshes leave it held.
    yfile(lake, 5)
    add_rescued_column(spark, lake, YELLOW, "cbd_congestion_fee double")
    withdraw_file(spark, lake, "yellow_tripdata_2023-02.parquet")
    refresh(spark, lake)
    assert months() == {5: 3} and verdicts() == {"03": (9, 2, True), "04": (4, 1, True), "05": (3, 0, False)}
    if refresh is refresh_streams:
        assert {r["trip_month"]: r["trips"] for r in spark.table("gold.stream_monthly_revenue").collect()} == {5: 3}
        assert spark.table("silver.stream_rejection_counts").count() == 3

    assert release_file(spark, lake, MARCH) and not release_file(spark, lake, MARCH)
    refresh(spark, lake)
    assert months() == {3: 7, 5: 3} and verdicts()["03"] == (9, 2, False)
    replace_file(spark, lake, YELLOW, MARCH)  # a new upload is judged anew
    refresh(spark, lake)
    assert months() == {5: 3} and verdicts()["03"] == (9, 2, True)


def test_a_promoted_column_reaches_held_rows_too(spark):
    lake = replace(new_lake(), most_failing=0.2)
    yfile(lake, 2)
    june(lake, amount=1000.0)
    refresh_incremental(spark, lake)
    add_rescued_column(spark, lake, YELLOW, "cbd_congestion_fee double")
    refresh_incremental(spark, lake)
    assert read_bronze(spark, lake.root, YELLOW).agg(F.sum("cbd_congestion_fee")).first()[0] == 2.75
    assert {r[4].month for r in business(spark)} == {2}


def june(lake, month=6, amount=10.0):
    """A file with an extra fee, NULL in its second trip, and a vendor that doesn't fit."""
    types = [("VendorID", YELLOW_TYPES[3][1]), *YELLOW_TYPES[1:], ("CBD_congestion_fee", YELLOW_TYPES[-1][1]), ("note", YELLOW_TYPES[6][1])]
    rows = [r | {"CBD_congestion_fee": fee, "note": note} for r, fee, note in zip(month_rows(month, amount=amount), (0.75, None, 2.0), ("a \"b\"", None, None))]
    yfile(lake, month, types=types, rows=rows)


def test_a_rescued_column_becomes_a_real_one_before_or_after_its_file(spark):
    found = []
    for late in (False, True):
        lake = new_lake()
        yfile(lake, 2)
        if not late:
            june(lake)
        refresh_bronze(spark, lake)
        stamps = snapshot(read_bronze(spark, lake.root, YELLOW).select("source_file", "ingestion_at"))
        for _ in range(2):
            add_rescued_column(spark, lake, YELLOW, "cbd_congestion_fee double")
        assert snapshot(read_bronze(spark, lake.root, YELLOW).select("source_file", "ingestion_at")) == stamps
        if late:
            june(lake)
            refresh_bronze(spark, lake)
        rows = read_bronze(spark, lake.root, YELLOW)
        assert rows.columns == read_table(spark, YELLOW.bronze_table).columns and rows.columns[19] == "cbd_congestion_fee"
        assert spark.table(YELLOW.bronze_table).agg(F.sum("cbd_congestion_fee")).first()[0] == 2.75
        rows = rows.drop("ingestion_at", "source_file_modified_at").withColumn("source_file", base_name("source_file"))
        found.append(sorted(((*r[:20], *sorted(json.loads(r[20] or "{}").items()), r[21]) for r in rows.collect()), key=str))
    assert found[0] == found[1]
    fees = Counter((r[19], len(r)) for r in found[0])
    assert fees == Counter({(None, 21): 3, (0.75, 23): 1, (None, 22): 1, (2.0, 22): 1})


def test_gold_keeps_few_files_for_each_month(spark):
    lake = new_lake()
    for month in (2, 3):
        yfile(lake, month, rows=month_rows(month, 9) * 30)
    refresh_streams(spark, lake)
    folder = streams.appended_location(lake.root, GOLD)
    assert len(glob.glob(f"{folder}/*/trip_year=2023/trip_month=2/*.parquet")) == 1
    assert os.path.isdir(folder) and read_table(spark, GOLD).count() == 540


def test_a_file_uploaded_again_under_another_name_stays_out(spark):
    lake, kinds = new_lake(), dict(YELLOW_TYPES)
    rows = month_rows(3) + month_rows(3)[:1]
    put = lambda name, rows, types=YELLOW_TYPES: write_file(f"{lake.landing['yellow']}/{name}.parquet", types, rows)
    put("b", rows)
    assert leave_out_copies(spark, lake) == {}
    refresh_bronze(spark, lake)
    other = [(name, pa.float64() if pa.types.is_integer(kinds[name]) else kinds[name]) for name in reversed(kinds)]
    put("a", rows[::-1], other)
    put("fewer", rows[:-1])
    put("repeats_another", rows[:-1] + rows[1:2])
    swapped = [{**r, "fare_amount": r.get("extra"), "extra": 7.0 if r is rows[0] else None} for r in rows]
    put("one", swapped)
    put("two", [{**r, "fare_amount": r["extra"], "extra": r["fare_amount"]} for r in swapped])
    put("without_a_column", rows, YELLOW_TYPES[:-1])
    open(f"{lake.landing['yellow']}/cut.parquet", "wb").write(b"PAR1 cut off")
    assert leave_out_copies(spark, lake) == {"a.parquet": "b.parquet"}
    refresh_bronze(spark, lake)
    stored = {r[0] for r in read_bronze(spark, lake.root, YELLOW).select(base_name("source_file")).distinct().collect()}
    assert stored == {f"{name}.parquet" for name in ("b", "fewer", "repeats_another", "one", "two", "without_a_column")}
    put("cut", rows)  # whole now, and ingested before anyone looks
    refresh_bronze(spark, lake)
    assert leave_out_copies(spark, lake) == {"cut.parquet": "b.parquet"} and leave_out_copies(spark, lake) == {}
    assert read_bronze(spark, lake.root, YELLOW).where(base_name("source_file") == "cut.parquet").count() == 0
