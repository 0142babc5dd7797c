"""Every report with expected-result SQL matches DuckDB on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tripflow.plans import jobs, quality_sql, reports_sql

CASES = [
    ("avg_amount_per_trip", jobs.avg_amount_per_trip, reports_sql.AVG_AMOUNT_PER_TRIP_SQL, ("avg_amount_per_trip",)),
    ("monthly_revenue", jobs.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL, ()),
    ("avg_monthly_revenue", jobs.avg_monthly_revenue, reports_sql.AVG_MONTHLY_REVENUE_SQL, ("avg_amount",)),
    ("avg_passengers_per_hour", jobs.avg_passengers_per_hour, reports_sql.AVG_PASSENGERS_PER_HOUR_SQL,
     ("avg_passenger_per_hour",)),
    ("avg_passengers_per_hour_by_fleet", jobs.avg_passengers_per_hour_by_fleet,
     reports_sql.AVG_PASSENGERS_PER_HOUR_BY_FLEET_SQL, ("avg_passengers",)),
    ("monthly_revenue_by_fleet", jobs.monthly_revenue_by_fleet, reports_sql.MONTHLY_REVENUE_BY_FLEET_SQL, ()),
    ("avg_amount_by_vendor_month", jobs.avg_amount_by_vendor_month, reports_sql.AVG_AMOUNT_BY_VENDOR_MONTH_SQL,
     ("avg_amount",)),
    ("hourly_trip_counts", jobs.hourly_trip_counts, reports_sql.HOURLY_TRIP_COUNTS_SQL, ()),
    ("daily_trip_summary", jobs.daily_trip_summary, reports_sql.DAILY_TRIP_SUMMARY_SQL, ()),
    ("avg_trip_minutes_by_hour", jobs.avg_trip_minutes_by_hour, reports_sql.AVG_TRIP_MINUTES_BY_HOUR_SQL,
     ("avg_minutes",)),
    ("trip_minutes_distribution", jobs.trip_minutes_distribution, reports_sql.TRIP_MINUTES_DISTRIBUTION_SQL, ()),
    ("amount_histogram", jobs.amount_histogram, reports_sql.AMOUNT_HISTOGRAM_SQL, ()),
    ("weekday_hour_counts", jobs.weekday_hour_counts, reports_sql.WEEKDAY_HOUR_COUNTS_SQL, ()),
    ("passenger_count_distribution", jobs.passenger_count_distribution,
     reports_sql.PASSENGER_COUNT_DISTRIBUTION_SQL, ()),
    ("unknown_vendor_report", jobs.unknown_vendor_report, reports_sql.UNKNOWN_VENDOR_REPORT_SQL, ()),
    ("out_of_period_trips", jobs.out_of_period_trips, reports_sql.OUT_OF_PERIOD_TRIPS_SQL, ()),
    ("passenger_quality_by_vendor", jobs.passenger_quality_by_vendor, reports_sql.PASSENGER_QUALITY_BY_VENDOR_SQL,
     ()),
    ("payment_type_summary", jobs.payment_type_summary, quality_sql.PAYMENT_TYPE_SUMMARY_SQL, ()),
    ("pickup_zone_counts", jobs.pickup_zone_counts, quality_sql.PICKUP_ZONE_COUNTS_SQL, ()),
    ("zone_pair_summary", jobs.zone_pair_summary, quality_sql.ZONE_PAIR_SUMMARY_SQL, ()),
    ("top_pickup_zones_by_month", jobs.top_pickup_zones_by_month, quality_sql.TOP_PICKUP_ZONES_BY_MONTH_SQL, ()),
    ("silver_rejection_summary", jobs.silver_rejection_summary, quality_sql.SILVER_REJECTION_SUMMARY_SQL, ()),
    ("exact_percentile_profile", jobs.exact_percentile_profile, quality_sql.EXACT_PERCENTILE_PROFILE_SQL, ()),
    ("time_range_profile", jobs.time_range_profile, quality_sql.TIME_RANGE_PROFILE_SQL, ()),
    ("late_rows_by_file", jobs.late_rows_by_file, quality_sql.LATE_ROWS_BY_FILE_SQL, ()),
    ("duplicate_trips_by_file", jobs.duplicate_trips_by_file, quality_sql.DUPLICATE_TRIPS_BY_FILE_SQL, ()),
    ("numeric_profile_by_file", jobs.numeric_profile_by_file, quality_sql.NUMERIC_PROFILE_BY_FILE_SQL, ()),
    ("charge_mismatch_by_file", jobs.charge_mismatch_by_file, quality_sql.CHARGE_MISMATCH_BY_FILE_SQL, ()),
    ("vendor_share_by_month", jobs.vendor_share_by_month, reports_sql.VENDOR_SHARE_BY_MONTH_SQL, ()),
    ("numeric_profile", jobs.numeric_profile, quality_sql.NUMERIC_PROFILE_SQL, ()),
    ("silver_reject_rows", jobs.silver_reject_rows, quality_sql.SILVER_REJECT_ROWS_SQL, ()),
    ("file_row_reconciliation", jobs.file_row_reconciliation, quality_sql.FILE_ROW_RECONCILIATION_SQL, ()),
    ("rescue_recovery_check", jobs.rescue_recovery_check, quality_sql.RESCUE_RECOVERY_CHECK_SQL, ()),
    ("landing_schema_profile", jobs.landing_schema_profile, quality_sql.LANDING_SCHEMA_PROFILE_SQL, ()),
    ("schema_drift_report", jobs.schema_drift_report, quality_sql.SCHEMA_DRIFT_REPORT_SQL, ()),
    ("null_profile_by_file", jobs.null_profile_by_file, quality_sql.NULL_PROFILE_BY_FILE_SQL, ()),
    ("landing_file_inventory", jobs.landing_file_inventory, quality_sql.LANDING_FILE_INVENTORY_SQL, ()),
    ("zone_revenue_by_hour", jobs.zone_revenue_by_hour, quality_sql.ZONE_REVENUE_BY_HOUR_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,rounded", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, scale, name, job, sql, rounded):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), folder, sql, rounded=rounded)


BUILDS = [
    ("silver_yellow_build", jobs.silver_yellow_build, reports_sql.SILVER_YELLOW_BUILD_SQL,
     ["type_id", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime"]),
    ("silver_green_build", jobs.silver_green_build, reports_sql.SILVER_GREEN_BUILD_SQL,
     ["type_id", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime"]),
    ("gold_trips_build", jobs.gold_trips_build, reports_sql.GOLD_TRIPS_BUILD_SQL,
     ["type_id", "type_name", "vendor_id", "vendor_name", "passenger_count", "total_amount", "pickup_datetime",
      "dropoff_datetime", "trip_year", "trip_month", "trip_day", "trip_hour"]),
]


@pytest.mark.parametrize("name,job,sql,business", BUILDS, ids=[b[0] for b in BUILDS])
def test_builds_match_expected_sql_on_business_columns(spark, name, job, sql, business):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = job(spark, folder)
    stamps = [c for c in df.columns if c.endswith("_at")]
    assert df.where(" AND ".join(f"{c} IS NOT NULL" for c in stamps)).count() == df.count()
    assert_same_rows(df.select(*business), folder, sql)
