"""Expected-result SQL for the gold reports, for DuckDB over the landed trip tables.

Each constant states what one report returns, independently of the Spark
plan: the tables are registered as views under their names and the whole
bronze -> silver -> gold derivation is written out in SQL. Tests run both
and compare. Whole minutes are computed from epoch microseconds, because
DuckDB's ``date_diff('minute', ...)`` counts minute boundaries crossed.
"""

# Gold trips derived from the landed tables: drifted values recovered, silver
# rules applied, fleets unioned, names decoded, calendar fields in UTC.
GOLD_TRIPS_SQL = """
WITH landed AS (
    SELECT 1 AS type_id, VendorID AS vendor, passenger_count AS passengers, total_amount,
           tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof FROM yellow_trips
    UNION ALL
    SELECT 1, VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
    FROM yellow_trips_jan
    UNION ALL
    SELECT 1, VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
    FROM yellow_trips_jun
    UNION ALL
    SELECT 2, VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime
    FROM green_trips
    UNION ALL
    SELECT 2, VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime
    FROM green_trips_jan
),
silver AS (
    SELECT type_id,
           TRY_CAST(vendor AS INTEGER) AS vendor_id,
           CAST(passengers AS DOUBLE) AS passenger_count,
           CAST(total_amount AS DOUBLE) AS total_amount,
           timezone('UTC', pu) AS pickup_datetime,
           timezone('UTC', dof) AS dropoff_datetime,
           CAST(trunc((epoch_us(dof) - epoch_us(pu)) / 60000000.0) AS BIGINT) AS trip_minutes
    FROM landed
),
gold AS (
    SELECT type_id,
           CASE type_id WHEN 1 THEN 'Yellow' WHEN 2 THEN 'Green' END AS type_name,
           vendor_id,
           CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies LLC'
                          WHEN 2 THEN 'Curb Mobility LLC'
                          WHEN 6 THEN 'Myle Technologies Inc'
                          WHEN 7 THEN 'Helix' END AS vendor_name,
           passenger_count, total_amount, pickup_datetime, dropoff_datetime, trip_minutes,
           CAST(year(pickup_datetime) AS INTEGER) AS trip_year,
           CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
           CAST(day(pickup_datetime) AS INTEGER) AS trip_day,
           CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour
    FROM silver
    WHERE total_amount BETWEEN 1 AND 180 AND trip_minutes BETWEEN 1 AND 90
),
period AS (
    SELECT * FROM gold WHERE trip_year = 2023 AND trip_month BETWEEN 1 AND 5
)
"""

AVG_AMOUNT_PER_TRIP_SQL = GOLD_TRIPS_SQL + """
SELECT trip_year, trip_month, round(avg(total_amount), 2) AS avg_amount_per_trip
FROM period WHERE type_id = 1
GROUP BY trip_year, trip_month ORDER BY trip_year, trip_month
"""

MONTHLY_REVENUE_SQL = GOLD_TRIPS_SQL + """
SELECT trip_year, trip_month, sum(total_amount) AS total_amount
FROM period WHERE type_id = 1
GROUP BY trip_year, trip_month ORDER BY trip_year, trip_month
"""

AVG_MONTHLY_REVENUE_SQL = GOLD_TRIPS_SQL + """
SELECT CAST(avg(s) AS DECIMAL(18, 2)) AS avg_amount
FROM (SELECT sum(total_amount) AS s FROM period WHERE type_id = 1 GROUP BY trip_year, trip_month) m
"""

AVG_PASSENGERS_PER_HOUR_SQL = GOLD_TRIPS_SQL + """
SELECT trip_year, trip_month, trip_hour, round(avg(passenger_count), 2) AS avg_passenger_per_hour
FROM gold WHERE trip_year = 2023 AND trip_month = 5 AND passenger_count BETWEEN 1 AND 5
GROUP BY trip_year, trip_month, trip_hour ORDER BY trip_year, trip_month, trip_hour
"""

AVG_PASSENGERS_PER_HOUR_BY_FLEET_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_hour, count(*) AS trips, round(avg(passenger_count), 2) AS avg_passengers
FROM gold WHERE trip_year = 2023 AND trip_month = 5 AND passenger_count BETWEEN 1 AND 5
GROUP BY type_name, trip_hour ORDER BY type_name, trip_hour
"""

MONTHLY_REVENUE_BY_FLEET_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_year, trip_month, count(*) AS trips, sum(total_amount) AS revenue,
       sum(total_amount) / count(*) AS avg_amount
FROM period GROUP BY type_name, trip_year, trip_month ORDER BY 1, 2, 3
"""

AVG_AMOUNT_BY_VENDOR_MONTH_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, vendor_id, vendor_name, trip_year, trip_month, count(*) AS trips,
       round(avg(total_amount), 2) AS avg_amount
FROM period GROUP BY type_name, vendor_id, vendor_name, trip_year, trip_month ORDER BY 1, 2, 4, 5
"""

HOURLY_TRIP_COUNTS_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_year, trip_month, trip_hour, count(*) AS trips
FROM period GROUP BY type_name, trip_year, trip_month, trip_hour ORDER BY 1, 2, 3, 4
"""

DAILY_TRIP_SUMMARY_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips,
       sum(total_amount) AS revenue, avg(passenger_count) AS avg_passengers
FROM period GROUP BY type_name, CAST(pickup_datetime AS DATE) ORDER BY 1, 2
"""

AVG_TRIP_MINUTES_BY_HOUR_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_hour, count(*) AS trips, round(avg(trip_minutes), 2) AS avg_minutes
FROM period GROUP BY type_name, trip_hour ORDER BY 1, 2
"""

TRIP_MINUTES_DISTRIBUTION_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_minutes, count(*) AS trips
FROM period GROUP BY type_name, trip_minutes ORDER BY 1, 2
"""

AMOUNT_HISTOGRAM_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, CAST(floor(total_amount / 5) * 5 AS DOUBLE) AS bucket_start, count(*) AS trips
FROM period GROUP BY 1, 2 ORDER BY 1, 2
"""

WEEKDAY_HOUR_COUNTS_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, trip_hour, count(*) AS trips
FROM period GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, passenger_count, count(*) AS trips
FROM period GROUP BY 1, 2 ORDER BY 1, 2
"""

UNKNOWN_VENDOR_REPORT_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, vendor_id, count(*) AS trips, sum(total_amount) AS revenue
FROM gold WHERE vendor_name IS NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

OUT_OF_PERIOD_TRIPS_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_year, trip_month, count(*) AS trips, sum(total_amount) AS revenue
FROM gold WHERE NOT (trip_year = 2023 AND trip_month BETWEEN 1 AND 5)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

PASSENGER_QUALITY_BY_VENDOR_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE passenger_count IS NULL) AS passengers_null,
       count(*) FILTER (WHERE passenger_count = 0) AS passengers_zero,
       count(*) FILTER (WHERE passenger_count > 5) AS passengers_over_5
FROM gold GROUP BY 1, 2 ORDER BY 1, 2
"""

GOLD_TRIPS_BUILD_SQL = GOLD_TRIPS_SQL + """
SELECT type_id, type_name, vendor_id, vendor_name, passenger_count, total_amount,
       pickup_datetime, dropoff_datetime, trip_year, trip_month, trip_day, trip_hour
FROM gold
"""

SILVER_YELLOW_BUILD_SQL = GOLD_TRIPS_SQL + """
SELECT type_id, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime
FROM gold WHERE type_id = 1
"""

SILVER_GREEN_BUILD_SQL = GOLD_TRIPS_SQL + """
SELECT type_id, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime
FROM gold WHERE type_id = 2
"""

VENDOR_SHARE_BY_MONTH_SQL = GOLD_TRIPS_SQL + """
, per_vendor AS (
    SELECT type_name, trip_year, trip_month, vendor_id, vendor_name, count(*) AS trips,
           sum(total_amount) AS revenue
    FROM period GROUP BY 1, 2, 3, 4, 5
)
SELECT *, trips / sum(trips) OVER (PARTITION BY type_name, trip_year, trip_month) AS trip_share,
       revenue / sum(revenue) OVER (PARTITION BY type_name, trip_year, trip_month) AS revenue_share
FROM per_vendor ORDER BY 1, 2, 3, 4
"""

# Running totals kept by the streams end equal to these batch statements.
STREAM_MONTHLY_REVENUE_SQL = GOLD_TRIPS_SQL + """
SELECT type_name, trip_year, trip_month, count(*) AS trips, sum(total_amount) AS revenue
FROM gold GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

STREAM_HOURLY_PASSENGERS_SQL = AVG_PASSENGERS_PER_HOUR_SQL
