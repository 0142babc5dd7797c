"""Reports on stored tables, on landing files by path, and on what earlier refreshes published. Every trip is made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from landing_files import YELLOW_TYPES, drifted, trip, write_file
from test_ingest_scenarios import new_lake, yfile
from tripflow.__main__ import main
from tripflow.config import YELLOW
from tripflow.pipeline import refresh_all_layers
from tripflow.plans.history import record_revenue, revenue_restatements
from tripflow.plans.profiles import path_profile
from tripflow.streaming.ingest import stored_trips


def test_path_profile_counts_values_of_every_type(spark, tmp_path):
    rows = [trip("tpep", 1, passengers, 10.0, "2023-01-01 10:00:00", 600, airport_fee=1.5) for passengers in (1, 4, None)]
    january = write_file(f"{tmp_path}/january [1].parquet", drifted(YELLOW_TYPES, {"Airport_fee": "airport_fee"}), rows)
    write_file(f"{tmp_path}/february.parquet", YELLOW_TYPES[:-1], [trip("tpep", 2, 7, -3.0, "2023-02-01 10:00:00", 600)])
    found = {r["column_name"]: r for r in path_profile(spark, str(tmp_path), YELLOW).collect()}
    assert set(found) == {name for name, _ in YELLOW_TYPES} and {r["rows"] for r in found.values()} == {4}
    passengers = found["passenger_count"]
    assert (passengers["nulls"], passengers["mean"], passengers["stddev"], passengers["min_value"], passengers["max_value"]) == (1, 4.0, 3.0, 1.0, 7.0)
    assert (found["Airport_fee"]["nulls"], found["Airport_fee"]["mean"], found["Airport_fee"]["earliest"]) == (1, 1.5, None)
    pickups = found["tpep_pickup_datetime"]
    assert (str(pickups["earliest"]), str(pickups["latest"]), pickups["mean"]) == ("2023-01-01 10:00:00", "2023-02-01 10:00:00", None)
    assert found["store_and_fwd_flag"]["nulls"] == 4
    one = {r["column_name"]: r["rows"] for r in path_profile(spark, january).collect()}
    assert one["airport_fee"] == 3


def test_nothing_at_a_path_is_an_error(spark, tmp_path):
    for look in (path_profile, stored_trips):
        with pytest.raises(Exception, match="(?i)not.exist|no Parquet file"):
            look(spark, f"{tmp_path}/missing").collect()
    with pytest.raises(FileNotFoundError):
        path_profile(spark, str(tmp_path))


def test_restatements_show_late_trips_and_record_nothing_twice(spark):
    lake = new_lake()
    times = [dt.datetime(2023, 7, day) for day in (1, 2)]
    for month, landed_at in enumerate(times, 1):
        yfile(lake, month)
        gold = refresh_all_layers(spark, lake)
        record_revenue(spark, gold, lake.root, landed_at)
    record_revenue(spark, gold.limit(0), lake.root, times[1])
    rows = {(r["landed_at"], r["trip_month"]): (r["trips"], r["previous_trips"]) for r in revenue_restatements(spark, lake.root).collect()}
    assert rows == {(times[0], 1): (3, None), (times[1], 1): (3, 3), (times[1], 2): (3, None)}


def test_command_line_reports_on_stored_tables(spark, capsys):
    lake = new_lake()
    yfile(lake, 2)
    refresh_all_layers(spark, lake)
    assert main(["stored", "gold_reports", "--root", lake.root]) == 0
    assert main(["stored", "bronze_percentiles", "--root", lake.root]) == 0
    assert main(["profile", lake.landing["yellow"], "--fleet", "yellow"]) == 0
    shown = capsys.readouterr().out
    assert "avg_monthly_revenue" in shown and "duration_p999" in shown and "Airport_fee" in shown
