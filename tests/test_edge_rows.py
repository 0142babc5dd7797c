"""Edge-case trips through bronze, silver, gold and the three headline reports.

All trips are made up for the test; each pins one rule (bounds, NULLs,
drifted types, late and stray pickups, unknown vendors, duplicates).
"""

from __future__ import annotations

import json
import tempfile

import pytest

from landing_files import GREEN_TYPES, YELLOW_TYPES, drifted, trip, write_file
from tripflow.config import GREEN, YELLOW
from tripflow.pipeline import Lakehouse, refresh_all_layers
from tripflow.plans import reports
from tripflow.streaming.ingest import read_bronze

Y_JAN = [
    trip("tpep", 1, 2.0, 10.00, "2023-01-10 08:00:00", 600),
    trip("tpep", 2, None, 20.00, "2023-01-31 23:50:00", 1200),
    trip("tpep", 2, 1.0, 15.00, "2008-12-31 23:00:00", 600),
]
Y_FEB = [
    trip("tpep", 6, 1, 1.00, "2023-02-01 09:00:00", 60),
    trip("tpep", 7, 1, 180.00, "2023-02-01 09:00:50", 5459),
    trip("tpep", 1, 1, 0.99, "2023-02-02 09:00:00", 600),
    trip("tpep", 1, 1, 180.01, "2023-02-02 09:00:00", 600),
    trip("tpep", 1, 1, None, "2023-02-02 09:00:00", 600),
    trip("tpep", 1, 1, -5.00, "2023-02-02 09:00:00", 600),
    trip("tpep", 1, 1, 10.00, "2023-02-03 09:00:50", 59),
    trip("tpep", 1, 1, 10.00, "2023-02-03 09:00:00", 5460),
    trip("tpep", 1, 1, 10.00, "2023-02-03 09:00:00", -120),
    trip("tpep", 1, 1, 10.00, "2023-02-03 09:00:00", None),
]
Y_MAY = [
    trip("tpep", 1, 1, 30.00, "2023-05-01 08:00:00", 600),
    trip("tpep", 1, 1, 30.00, "2023-05-01 08:00:00", 600),
    trip("tpep", 5, 0, 12.00, "2023-05-01 08:30:00", 600),
    trip("tpep", 2, 6, 28.00, "2023-05-01 23:00:00", 600),
    trip("tpep", 2, 1, 40.00, "2023-06-01 00:05:00", 600),
]
G_JAN = [trip("lpep", 2, 3.0, 9.00, "2023-01-05 12:00:00", 300)]
G_MAY = [
    trip("lpep", 2, 5, 50.00, "2023-05-02 08:15:00", 900),
    trip("lpep", None, 2, 8.00, "2023-05-31 23:59:59", 120),
]


@pytest.fixture(scope="module")
def lake(spark):
    base = tempfile.mkdtemp(prefix="edge-rows-")
    y, g = f"{base}/landing/yellow", f"{base}/landing/green"
    write_file(f"{y}/yellow_tripdata_2023-01.parquet", drifted(YELLOW_TYPES, {"Airport_fee": "airport_fee"}), Y_JAN)
    write_file(f"{y}/yellow_tripdata_2023-02.parquet", YELLOW_TYPES, Y_FEB)
    write_file(f"{y}/yellow_tripdata_2023-05.parquet", YELLOW_TYPES, Y_MAY)
    write_file(f"{g}/green_tripdata_2023-01.parquet", drifted(GREEN_TYPES), G_JAN)
    write_file(f"{g}/green_tripdata_2023-05.parquet", GREEN_TYPES, G_MAY)
    lk = Lakehouse(landing={"yellow": y, "green": g}, root=f"{base}/lake", checkpoints=f"{base}/checkpoints")
    gold = refresh_all_layers(spark, lk)
    return lk, gold


def test_bronze_rows_and_rescue(spark, lake):
    lk, _ = lake
    yb = read_bronze(spark, lk.root, YELLOW)
    gb = read_bronze(spark, lk.root, GREEN)
    assert yb.count() == 18 and gb.count() == 3
    rescued = yb.where("_rescued_data IS NOT NULL").collect()
    assert len(rescued) == 3
    assert all(r["source_file"].endswith("yellow_tripdata_2023-01.parquet") for r in rescued)
    first = [r for r in rescued if r["total_amount"] == 10.0][0]
    assert json.loads(first["_rescued_data"]) == {"VendorID": 1, "passenger_count": 2.0}
    assert first["VendorID"] is None and first["passenger_count"] is None
    second = [r for r in rescued if r["total_amount"] == 20.0][0]
    assert json.loads(second["_rescued_data"]) == {"VendorID": 2}
    assert gb.where("_rescued_data IS NOT NULL").count() == 1
    assert yb.where("Airport_fee IS NOT NULL").count() == 0


def test_silver_and_gold(spark, lake):
    _, gold = lake
    rows = gold.collect()
    assert len(rows) == 13
    assert sum(1 for r in rows if r["type_id"] == 1) == 10
    assert sum(1 for r in rows if r["vendor_name"] is None) == 2
    jan = [r for r in rows if r["total_amount"] == 10.0 and r["trip_month"] == 1][0]
    assert jan["vendor_id"] == 1 and jan["passenger_count"] == 2.0
    null_pass = [r for r in rows if r["total_amount"] == 20.0][0]
    assert null_pass["passenger_count"] is None and null_pass["trip_month"] == 1
    for r in rows:
        assert r["ingestion_at"] <= r["processed_at"] <= r["updated_at"]


def test_headline_reports(spark, lake):
    _, gold = lake
    a1 = [tuple(r) for r in reports.avg_amount_per_trip(gold).collect()]
    assert a1 == [(2023, 1, 15.0), (2023, 2, 90.5), (2023, 5, 25.0)]
    a2 = [tuple(r) for r in reports.monthly_revenue(gold).collect()]
    assert a2 == [(2023, 1, 30.0), (2023, 2, 181.0), (2023, 5, 100.0)]
    a3 = reports.avg_monthly_revenue(gold).collect()
    assert len(a3) == 1 and float(a3[0][0]) == 103.67
    a4 = [tuple(r) for r in reports.avg_passengers_per_hour(gold).collect()]
    assert a4 == [(2023, 5, 8, 2.33), (2023, 5, 23, 2.0)]


def test_avg_monthly_revenue_without_trips_is_one_null_row(spark, lake):
    _, gold = lake
    empty = gold.where("type_id = 99")
    rows = reports.avg_monthly_revenue(empty).collect()
    assert len(rows) == 1 and rows[0][0] is None
