"""Expected-result SQL for the bronze-level quality reports and landing-file profiles.

For DuckDB over the landed trip tables registered as views under their names.
Every trip table has a ``file_name`` column naming its landing file.
"""

# Both fleets' landed rows with the columns they share; pickup and dropoff in UTC.
BRONZE_TRIPS_SQL = """
WITH raw AS (
    SELECT 'yellow' AS fleet, file_name, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           VendorID AS vendor, passenger_count AS passengers
    FROM yellow_trips
    UNION ALL
    SELECT 'yellow', file_name, tpep_pickup_datetime, tpep_dropoff_datetime,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           VendorID, passenger_count
    FROM yellow_trips_jan
    UNION ALL
    SELECT 'yellow', file_name, tpep_pickup_datetime, tpep_dropoff_datetime,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           VendorID, passenger_count
    FROM yellow_trips_jun
    UNION ALL
    SELECT 'green', file_name, lpep_pickup_datetime, lpep_dropoff_datetime,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           VendorID, passenger_count
    FROM green_trips
    UNION ALL
    SELECT 'green', file_name, lpep_pickup_datetime, lpep_dropoff_datetime,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           VendorID, passenger_count
    FROM green_trips_jan
),
bronze AS (
    SELECT fleet, file_name, timezone('UTC', pu) AS pickup_datetime, timezone('UTC', dof) AS dropoff_datetime,
           CAST(trunc((epoch_us(dof) - epoch_us(pu)) / 60000000.0) AS BIGINT) AS trip_minutes,
           PULocationID, DOLocationID, payment_type, tip_amount, total_amount, trip_distance,
           TRY_CAST(vendor AS INTEGER) AS vendor_id, CAST(passengers AS DOUBLE) AS passenger_count,
           vendor AS landed_vendor, passengers AS landed_passengers
    FROM raw
)
"""

PAYMENT_TYPE_SUMMARY_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, payment_type, count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM bronze GROUP BY 1, 2 ORDER BY 1, 2
"""

PICKUP_ZONE_COUNTS_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, PULocationID, count(*) AS trips, sum(total_amount) AS revenue
FROM bronze GROUP BY 1, 2 ORDER BY 1, 2
"""

ZONE_PAIR_SUMMARY_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, PULocationID, DOLocationID, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_amount
FROM bronze GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

TOP_PICKUP_ZONES_BY_MONTH_SQL = BRONZE_TRIPS_SQL + """
, counts AS (
    SELECT fleet, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, PULocationID, count(*) AS trips
    FROM bronze
    WHERE year(pickup_datetime) = 2023 AND month(pickup_datetime) BETWEEN 1 AND 5 AND PULocationID IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY fleet, pickup_month ORDER BY trips DESC, PULocationID) AS INTEGER)
           AS rank
    FROM counts
)
SELECT fleet, pickup_month, rank, PULocationID, trips FROM ranked WHERE rank <= 5 ORDER BY 1, 2, 3
"""

SILVER_REJECTION_SUMMARY_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, file_name, count(*) AS bronze_rows,
       count(*) FILTER (WHERE total_amount IS NULL) AS amount_null,
       count(*) FILTER (WHERE total_amount NOT BETWEEN 1 AND 180) AS amount_out_of_range,
       count(*) FILTER (WHERE trip_minutes IS NULL) AS minutes_null,
       count(*) FILTER (WHERE trip_minutes NOT BETWEEN 1 AND 90) AS minutes_out_of_range,
       count(*) FILTER (WHERE total_amount BETWEEN 1 AND 180 AND trip_minutes BETWEEN 1 AND 90) AS silver_rows
FROM bronze GROUP BY 1, 2 ORDER BY 2
"""

EXACT_PERCENTILE_PROFILE_SQL = BRONZE_TRIPS_SQL + """
, pos AS (
    SELECT CASE fleet WHEN 'yellow' THEN 'Yellow' ELSE 'Green' END AS type, total_amount, trip_minutes
    FROM bronze WHERE total_amount > 0 AND trip_minutes > 0
), a AS (
    SELECT type, total_amount AS v, row_number() OVER (PARTITION BY type ORDER BY total_amount) AS rn,
           count(*) OVER (PARTITION BY type) AS n FROM pos
), d AS (
    SELECT type, trip_minutes AS v, row_number() OVER (PARTITION BY type ORDER BY trip_minutes) AS rn,
           count(*) OVER (PARTITION BY type) AS n FROM pos
), qa AS (
    SELECT type,
           min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS total_amount_p50,
           min(v) FILTER (WHERE rn >= ceil(0.99 * n)) AS total_amount_p99,
           min(v) FILTER (WHERE rn >= ceil(0.999 * n)) AS total_amount_p999
    FROM a GROUP BY type
), qd AS (
    SELECT type,
           min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS duration_p50,
           min(v) FILTER (WHERE rn >= ceil(0.99 * n)) AS duration_p99,
           min(v) FILTER (WHERE rn >= ceil(0.999 * n)) AS duration_p999
    FROM d GROUP BY type
)
SELECT qa.type, total_amount_p50, total_amount_p99, total_amount_p999, duration_p50, duration_p99, duration_p999
FROM qa JOIN qd USING (type) ORDER BY 1
"""

TIME_RANGE_PROFILE_SQL = BRONZE_TRIPS_SQL + """
SELECT file_name, fleet, count(*) AS rows,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup,
       min(dropoff_datetime) AS min_dropoff, max(dropoff_datetime) AS max_dropoff,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_nulls,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_nulls
FROM bronze GROUP BY 1, 2 ORDER BY 1
"""

LATE_ROWS_BY_FILE_SQL = BRONZE_TRIPS_SQL + """
SELECT b.file_name, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips
FROM bronze b JOIN landing_files l ON b.file_name = l.file_name
WHERE pickup_datetime IS NULL
   OR year(pickup_datetime) <> year(l.data_month) OR month(pickup_datetime) <> month(l.data_month)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

DUPLICATE_TRIPS_BY_FILE_SQL = """
WITH per_table AS (
    SELECT file_name, sum(c) AS rows, count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS c FROM yellow_trips GROUP BY ALL) GROUP BY file_name
    UNION ALL
    SELECT file_name, sum(c), count(*) FROM (SELECT *, count(*) AS c FROM yellow_trips_jan GROUP BY ALL) GROUP BY file_name
    UNION ALL
    SELECT file_name, sum(c), count(*) FROM (SELECT *, count(*) AS c FROM yellow_trips_jun GROUP BY ALL) GROUP BY file_name
    UNION ALL
    SELECT file_name, sum(c), count(*) FROM (SELECT *, count(*) AS c FROM green_trips GROUP BY ALL) GROUP BY file_name
    UNION ALL
    SELECT file_name, sum(c), count(*) FROM (SELECT *, count(*) AS c FROM green_trips_jan GROUP BY ALL) GROUP BY file_name
)
SELECT file_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS repeated_rows
FROM per_table GROUP BY file_name ORDER BY file_name
"""

NUMERIC_PROFILE_BY_FILE_SQL = """
WITH raw AS (
    SELECT file_name, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount,
           tip_amount, total_amount FROM yellow_trips
    UNION ALL SELECT file_name, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount,
           total_amount FROM yellow_trips_jan
    UNION ALL SELECT file_name, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount,
           total_amount FROM yellow_trips_jun
    UNION ALL SELECT file_name, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount,
           total_amount FROM green_trips
    UNION ALL SELECT file_name, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount,
           total_amount FROM green_trips_jan
), long AS (
    UNPIVOT raw ON passenger_count, trip_distance, fare_amount, tip_amount, total_amount
    INTO NAME column_name VALUE v
)
SELECT r.file_name, c.column_name,
       count(l.v) AS count, avg(l.v) AS mean, stddev_samp(l.v) AS stddev, min(l.v) AS min, max(l.v) AS max
FROM (SELECT DISTINCT file_name FROM raw) r
CROSS JOIN (VALUES ('passenger_count'), ('trip_distance'), ('fare_amount'), ('tip_amount'), ('total_amount'))
    c(column_name)
LEFT JOIN long l ON l.file_name = r.file_name AND l.column_name = c.column_name
GROUP BY 1, 2 ORDER BY 1, 2
"""

CHARGE_MISMATCH_BY_FILE_SQL = """
WITH charges AS (
    SELECT 'yellow' AS fleet, file_name, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
           + coalesce(Airport_fee, 0) AS s
    FROM yellow_trips
    UNION ALL
    SELECT 'yellow', file_name, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
           + coalesce(airport_fee, 0)
    FROM yellow_trips_jan
    UNION ALL
    SELECT 'yellow', file_name, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
    FROM yellow_trips_jun
    UNION ALL
    SELECT 'green', file_name, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0)
    FROM green_trips
    UNION ALL
    SELECT 'green', file_name, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0)
    FROM green_trips_jan
)
SELECT fleet, file_name, count(*) AS rows,
       count(*) FILTER (WHERE total_amount IS NULL) AS total_null,
       count(*) FILTER (WHERE abs(total_amount - s) > 0.01) AS mismatched,
       max(abs(total_amount - s)) AS max_gap
FROM charges GROUP BY 1, 2 ORDER BY 2
"""

SILVER_REJECT_ROWS_SQL = BRONZE_TRIPS_SQL + """
, flagged AS (
    SELECT fleet, file_name, vendor_id, passenger_count, CAST(total_amount AS DOUBLE) AS total_amount,
           pickup_datetime, dropoff_datetime, trip_minutes,
           coalesce(NOT (total_amount BETWEEN 1 AND 180), true) AS bad_amount,
           coalesce(NOT (trip_minutes BETWEEN 1 AND 90), true) AS bad_minutes
    FROM bronze
)
SELECT * FROM flagged WHERE bad_amount OR bad_minutes
"""

FILE_ROW_RECONCILIATION_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, count(*) AS landed_rows, count(*) AS bronze_rows,
       count(*) FILTER (WHERE total_amount BETWEEN 1 AND 180 AND trip_minutes BETWEEN 1 AND 90) AS silver_rows,
       count(*) FILTER (WHERE total_amount BETWEEN 1 AND 180 AND trip_minutes BETWEEN 1 AND 90) AS gold_rows
FROM bronze GROUP BY fleet ORDER BY fleet
"""

RESCUE_RECOVERY_CHECK_SQL = BRONZE_TRIPS_SQL + """
SELECT file_name, count(landed_vendor) AS vendor_landed, count(vendor_id) AS vendor_recovered,
       count(landed_passengers) AS passengers_landed, count(passenger_count) AS passengers_recovered,
       sum(CAST(landed_passengers AS DOUBLE)) AS passenger_sum_landed, sum(passenger_count) AS passenger_sum_recovered
FROM bronze GROUP BY file_name ORDER BY file_name
"""

STREAM_REJECTION_COUNTS_SQL = SILVER_REJECTION_SUMMARY_SQL

NUMERIC_PROFILE_SQL = """
WITH landed AS (
    SELECT 'yellow' AS fleet, file_name, CAST(passenger_count AS DOUBLE) AS passenger_count, total_amount
    FROM yellow_trips
    UNION ALL SELECT 'yellow', file_name, CAST(passenger_count AS DOUBLE), total_amount FROM yellow_trips_jan
    UNION ALL SELECT 'yellow', file_name, CAST(passenger_count AS DOUBLE), total_amount FROM yellow_trips_jun
    UNION ALL SELECT 'green', file_name, CAST(passenger_count AS DOUBLE), total_amount FROM green_trips
    UNION ALL SELECT 'green', file_name, CAST(passenger_count AS DOUBLE), total_amount FROM green_trips_jan
), scoped AS (
    SELECT fleet, 'folder' AS scope, passenger_count, total_amount FROM landed
    UNION ALL
    SELECT fleet, 'january', passenger_count, total_amount FROM landed WHERE file_name LIKE '%2023-01.parquet'
), long AS (
    SELECT fleet, scope, 'passenger_count' AS column_name, passenger_count AS v FROM scoped
    UNION ALL
    SELECT fleet, scope, 'total_amount', total_amount FROM scoped
)
SELECT fleet, scope, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM long GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

# Columns of the landed tables as DuckDB describes them, with Spark SQL type names.
LANDED_COLUMNS_SQL = """
WITH cols AS (
    SELECT table_name,
           CASE WHEN table_name LIKE 'yellow%' THEN 'yellow' ELSE 'green' END AS fleet,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY column_index) AS INTEGER) AS position,
           column_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' WHEN 'FLOAT' THEN 'float'
                          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
    FROM duckdb_columns()
    WHERE table_name IN ('yellow_trips', 'yellow_trips_jan', 'yellow_trips_jun', 'green_trips', 'green_trips_jan')
      AND column_name <> 'file_name'
),
files AS (
    SELECT DISTINCT 'yellow_trips' AS table_name, file_name FROM yellow_trips
    UNION ALL SELECT DISTINCT 'yellow_trips_jan', file_name FROM yellow_trips_jan
    UNION ALL SELECT DISTINCT 'yellow_trips_jun', file_name FROM yellow_trips_jun
    UNION ALL SELECT DISTINCT 'green_trips', file_name FROM green_trips
    UNION ALL SELECT DISTINCT 'green_trips_jan', file_name FROM green_trips_jan
),
file_columns AS (
    SELECT f.file_name, c.fleet, c.position, c.column_name, c.data_type
    FROM files f JOIN cols c USING (table_name)
)
"""

LANDING_SCHEMA_PROFILE_SQL = LANDED_COLUMNS_SQL + """
SELECT DISTINCT file_name, position, column_name, data_type FROM file_columns ORDER BY 1, 2
"""

# The bronze target schemas: column name and type of each fleet, in bronze order.
BRONZE_TARGETS_SQL = """
, target(fleet, column_name, data_type) AS (VALUES
    ('yellow', 'VendorID', 'int'), ('yellow', 'tpep_pickup_datetime', 'timestamp'),
    ('yellow', 'tpep_dropoff_datetime', 'timestamp'), ('yellow', 'passenger_count', 'bigint'),
    ('yellow', 'trip_distance', 'double'), ('yellow', 'RatecodeID', 'bigint'),
    ('yellow', 'store_and_fwd_flag', 'string'), ('yellow', 'PULocationID', 'int'), ('yellow', 'DOLocationID', 'int'),
    ('yellow', 'payment_type', 'bigint'), ('yellow', 'fare_amount', 'double'), ('yellow', 'extra', 'double'),
    ('yellow', 'mta_tax', 'double'), ('yellow', 'tip_amount', 'double'), ('yellow', 'tolls_amount', 'double'),
    ('yellow', 'improvement_surcharge', 'double'), ('yellow', 'total_amount', 'double'),
    ('yellow', 'congestion_surcharge', 'double'), ('yellow', 'Airport_fee', 'double'),
    ('green', 'VendorID', 'int'), ('green', 'lpep_pickup_datetime', 'timestamp'),
    ('green', 'lpep_dropoff_datetime', 'timestamp'), ('green', 'store_and_fwd_flag', 'string'),
    ('green', 'RatecodeID', 'bigint'), ('green', 'PULocationID', 'int'), ('green', 'DOLocationID', 'int'),
    ('green', 'passenger_count', 'bigint'), ('green', 'trip_distance', 'double'), ('green', 'fare_amount', 'double'),
    ('green', 'extra', 'double'), ('green', 'mta_tax', 'double'), ('green', 'tip_amount', 'double'),
    ('green', 'tolls_amount', 'double'), ('green', 'ehail_fee', 'double'), ('green', 'improvement_surcharge', 'double'),
    ('green', 'total_amount', 'double'), ('green', 'payment_type', 'bigint'), ('green', 'trip_type', 'bigint'),
    ('green', 'congestion_surcharge', 'double')
)
"""

SCHEMA_DRIFT_REPORT_SQL = LANDED_COLUMNS_SQL + BRONZE_TARGETS_SQL + """
, matched AS (
    SELECT fc.fleet, fc.file_name, t.column_name AS target_name, fc.column_name AS file_column,
           fc.data_type AS file_type, t.data_type AS target_type
    FROM file_columns fc JOIN target t ON t.fleet = fc.fleet AND lower(t.column_name) = lower(fc.column_name)
), issues AS (
    SELECT fleet, file_name, target_name AS column_name, 'type' AS issue, file_type, target_type
    FROM matched WHERE file_type <> target_type
    UNION ALL
    SELECT fleet, file_name, target_name, 'case', file_type, target_type
    FROM matched WHERE file_type = target_type AND file_column <> target_name
    UNION ALL
    SELECT fc.fleet, fc.file_name, fc.column_name, 'extra', fc.data_type, CAST(NULL AS VARCHAR)
    FROM file_columns fc
    WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.fleet = fc.fleet AND lower(t.column_name) = lower(fc.column_name))
    UNION ALL
    SELECT t.fleet, f.file_name, t.column_name, 'missing', CAST(NULL AS VARCHAR), t.data_type
    FROM (SELECT DISTINCT fleet, file_name FROM file_columns) f JOIN target t USING (fleet)
    WHERE NOT EXISTS (SELECT 1 FROM file_columns fc
                      WHERE fc.file_name = f.file_name AND lower(fc.column_name) = lower(t.column_name))
)
SELECT DISTINCT * FROM issues ORDER BY file_name, column_name, issue
"""

STREAM_SCHEMA_DRIFT_ALERTS_SQL = SCHEMA_DRIFT_REPORT_SQL

NULL_PROFILE_BY_FILE_SQL = """
WITH u AS (
    UNPIVOT (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name)::VARCHAR, chr(0)) FROM yellow_trips)
        ON COLUMNS(* EXCLUDE file_name) INTO NAME column_name VALUE v
    UNION ALL
    UNPIVOT (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name)::VARCHAR, chr(0)) FROM yellow_trips_jan)
        ON COLUMNS(* EXCLUDE file_name) INTO NAME column_name VALUE v
    UNION ALL
    UNPIVOT (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name)::VARCHAR, chr(0)) FROM yellow_trips_jun)
        ON COLUMNS(* EXCLUDE file_name) INTO NAME column_name VALUE v
    UNION ALL
    UNPIVOT (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name)::VARCHAR, chr(0)) FROM green_trips)
        ON COLUMNS(* EXCLUDE file_name) INTO NAME column_name VALUE v
    UNION ALL
    UNPIVOT (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name)::VARCHAR, chr(0)) FROM green_trips_jan)
        ON COLUMNS(* EXCLUDE file_name) INTO NAME column_name VALUE v
)
SELECT file_name, column_name, count(*) AS rows, count(*) FILTER (WHERE v = chr(0)) AS nulls
FROM u GROUP BY 1, 2 ORDER BY 1, 2
"""

LANDING_FILE_INVENTORY_SQL = LANDED_COLUMNS_SQL + """
, counts AS (
    SELECT 'yellow_trips' AS table_name, file_name, count(*) AS n FROM yellow_trips GROUP BY file_name
    UNION ALL SELECT 'yellow_trips_jan', file_name, count(*) FROM yellow_trips_jan GROUP BY file_name
    UNION ALL SELECT 'yellow_trips_jun', file_name, count(*) FROM yellow_trips_jun GROUP BY file_name
    UNION ALL SELECT 'green_trips', file_name, count(*) FROM green_trips GROUP BY file_name
    UNION ALL SELECT 'green_trips_jan', file_name, count(*) FROM green_trips_jan GROUP BY file_name
), ncols AS (
    SELECT table_name, count(*) AS ncols FROM cols GROUP BY table_name
), per_file AS (
    SELECT file_name, sum(n) AS n, max(ncols) AS ncols FROM counts JOIN ncols USING (table_name) GROUP BY file_name
)
SELECT l.file_name, l.fleet, l.data_month, timezone('UTC', l.modified_at) AS modified_at,
       timezone('UTC', l.landed_at) AS landed_at, CAST(coalesce(p.n, 0) AS BIGINT) AS rows,
       CAST(p.ncols AS INTEGER) AS columns
FROM landing_files l LEFT JOIN per_file p USING (file_name) ORDER BY 1
"""

ZONE_REVENUE_BY_HOUR_SQL = BRONZE_TRIPS_SQL + """
SELECT fleet, PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       sum(total_amount) AS revenue
FROM bronze WHERE year(pickup_datetime) = 2023 AND month(pickup_datetime) BETWEEN 1 AND 5
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
