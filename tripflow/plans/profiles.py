"""Profiles of the landing files: values, times, NULLs, schemas and drift.

The profiles read values as the files store them. Every file-level profile is
one scan of the landed rows and one hash aggregation keyed by ``file_name``
(a few rows per file), unpivoted afterwards, so the shuffle carries one row
per file and task instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import FLEETS, Fleet
from tripflow.operators.frames import profile_nulls, profile_numeric, profile_time_range
from tripflow.operators.rescue import drift_issues
from tripflow.session import use_utc
from tripflow.sources.landed_tables import FILE_NAME, landed_tables, landing_files, raw_file_rows

PROFILE_STATS = ("count", "mean", "stddev", "min", "max")


def file_month(file_name="file_name") -> F.Column:
    """'YYYY-MM' of a landing file named ``<fleet>_tripdata_YYYY-MM.parquet``."""
    return F.regexp_extract(F.col(file_name), r"(\d{4}-\d{2})\.parquet$", 1)


def _stats(c: F.Column):
    return [F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)]


def _stat_struct(label_cols: dict, aggs_prefix: str):
    return F.struct(
        *[F.lit(v).alias(k) for k, v in label_cols.items()],
        F.col(f"{aggs_prefix}_count").alias("count"),
        F.col(f"{aggs_prefix}_mean").alias("mean"),
        F.col(f"{aggs_prefix}_stddev").alias("stddev"),
        F.col(f"{aggs_prefix}_min").alias("min"),
        F.col(f"{aggs_prefix}_max").alias("max"),
    )


def numeric_profile(
    spark: SparkSession, folder: str, columns=("passenger_count", "total_amount"), january: str = "2023-01"
) -> DataFrame:
    """Count, mean, sample stddev, min and max per fleet, for the whole folder and its January file.

    Both scopes come out of one aggregation: the January scope is a conditional
    aggregate, so no row is duplicated. Values are read as DOUBLE, so drifted
    files are profiled too.
    """
    use_utc(spark)
    parts = []
    for fleet in FLEETS:
        rows = raw_file_rows(spark, folder, fleet, {c: T.DoubleType() for c in columns})
        if rows is None:
            continue
        is_jan = file_month() == F.lit(january)
        aggs = []
        structs = []
        for scope, cond in (("folder", None), ("january", is_jan)):
            for c in columns:
                v = F.col(c) if cond is None else F.when(cond, F.col(c))
                prefix = f"{scope}__{c}"
                aggs += [a.alias(f"{prefix}_{s}") for a, s in zip(_stats(v), PROFILE_STATS)]
                structs.append(_stat_struct({"scope": scope, "column_name": c}, prefix))
        agg = rows.agg(*aggs)
        parts.append(agg.select(F.lit(fleet.name).alias("fleet"), F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_profile_by_file(
    spark: SparkSession,
    folder: str,
    columns=("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"),
) -> DataFrame:
    """Per landing file and column: count, mean, sample stddev, min and max, read as DOUBLE."""
    use_utc(spark)
    out = None
    for fleet in FLEETS:
        rows = raw_file_rows(spark, folder, fleet, {c: T.DoubleType() for c in columns})
        if rows is None:
            continue
        out = rows if out is None else out.unionByName(rows)
    return profile_numeric(out, columns, by=[FILE_NAME])


def time_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows, earliest and latest pickup and dropoff, and NULL counts."""
    use_utc(spark)
    out = None
    for fleet in FLEETS:
        rows = raw_file_rows(
            spark, folder, fleet,
            {fleet.pickup_column: T.TimestampType(), fleet.dropoff_column: T.TimestampType()},
        )
        if rows is None:
            continue
        rows = rows.select(
            FILE_NAME,
            F.lit(fleet.name).alias("fleet"),
            F.col(fleet.pickup_column).alias("pickup"),
            F.col(fleet.dropoff_column).alias("dropoff"),
        )
        out = rows if out is None else out.unionByName(rows)
    return profile_time_range(out, "pickup", "dropoff", by=[FILE_NAME, "fleet"])


def _file_names(df: DataFrame) -> DataFrame:
    return df.select(FILE_NAME).distinct()


def _per_file_literals(df: DataFrame, records: list[dict], schema: T.StructType) -> DataFrame:
    """Attach the same small list of literal records to every landing file of ``df``.

    The records are a schema's columns (tens of entries), expanded with
    ``inline`` per file: a generator, not a join.
    """
    if not records:
        return _file_names(df).select(FILE_NAME, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)
    arr = F.array(
        *[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]) for r in records]
    )
    return _file_names(df).select(FILE_NAME, F.inline(arr))


def landing_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file's columns with position (from 1), name as spelt and Spark SQL type."""
    use_utc(spark)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    out = None
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            cols = [f for f in df.schema.fields if f.name != FILE_NAME]
            recs = [
                {"position": i + 1, "column_name": f.name, "data_type": f.dataType.simpleString()}
                for i, f in enumerate(cols)
            ]
            part = _per_file_literals(df, recs, schema)
            out = part if out is None else out.unionByName(part)
    # A file spread over several tables of one schema is listed once.
    return out.distinct()


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
    ]
)


def drift_records(file_schema: T.StructType, fleet: Fleet) -> list[dict]:
    """The drift issues of one file schema as records for a literal array."""
    return [
        {"column_name": c, "issue": i, "file_type": ft, "target_type": tt}
        for c, i, ft, tt in drift_issues(file_schema, fleet.target_schema, passthrough=(FILE_NAME,))
    ]


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing-file column that disagrees with its fleet's bronze schema."""
    use_utc(spark)
    out = None
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            recs = drift_records(df.schema, fleet)
            if not recs:
                continue
            part = _per_file_literals(df, recs, DRIFT_SCHEMA).select(
                F.lit(fleet.name).alias("fleet"), FILE_NAME, "column_name", "issue", "file_type", "target_type"
            )
            out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame(
            [], "fleet string, file_name string, column_name string, issue string, file_type string, target_type string"
        )
    return out.distinct()


def null_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in every column of every landing file, with the file's row count."""
    use_utc(spark)
    out = None
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            part = profile_nulls(df, [c for c in df.columns if c != FILE_NAME], by=[FILE_NAME])
            out = part if out is None else out.unionByName(part)
    # A file spread over several tables is the union of its rows.
    return (
        out.groupBy(FILE_NAME, "column_name")
        .agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"))
    )


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing file: fleet, month, times, row count and column count."""
    use_utc(spark)
    counts = None
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            ncols = len([c for c in df.columns if c != FILE_NAME])
            part = df.groupBy(FILE_NAME).agg(F.count(F.lit(1)).alias("rows")).withColumn(
                "columns", F.lit(ncols).cast(T.IntegerType())
            )
            counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy(FILE_NAME).agg(F.sum("rows").alias("rows"), F.max("columns").alias("columns"))
    lf = landing_files(spark, folder)
    return (
        lf.join(counts, on=FILE_NAME, how="left")
        .select(
            FILE_NAME,
            "fleet",
            "data_month",
            "modified_at",
            "landed_at",
            F.coalesce(F.col("rows"), F.lit(0)).cast(T.LongType()).alias("rows"),
            F.col("columns").cast(T.IntegerType()).alias("columns"),
        )
    )


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, trips whose pickup month differs from the file's month, or is NULL.

    Trips are first counted per (file, pickup year, pickup month) -- a few rows
    per file -- and only those counts meet the landing-file list.
    """
    use_utc(spark)
    out = None
    for fleet in FLEETS:
        rows = raw_file_rows(spark, folder, fleet, {fleet.pickup_column: T.TimestampType()})
        if rows is None:
            continue
        p = F.col(fleet.pickup_column)
        part = rows.groupBy(
            FILE_NAME, F.year(p).alias("pickup_year"), F.month(p).alias("pickup_month")
        ).agg(F.count(F.lit(1)).alias("trips"))
        out = part if out is None else out.unionByName(part)
    lf = landing_files(spark, folder).select(FILE_NAME, "data_month")
    late = (
        F.col("pickup_year").isNull()
        | (F.col("pickup_year") != F.year("data_month"))
        | (F.col("pickup_month") != F.month("data_month"))
    )
    return (
        out.groupBy(FILE_NAME, "pickup_year", "pickup_month")
        .agg(F.sum("trips").alias("trips"))
        .join(lf, on=FILE_NAME, how="inner")
        .where(late)
        .select(FILE_NAME, "pickup_year", "pickup_month", "trips")
    )


def duplicate_trips_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows, distinct rows (every column equal, NULL equal to NULL), repeats.

    Rows are first counted by a 64-bit hash. A hash seen once is a distinct row; only rows whose hash
    repeats are compared on all their columns, so the result is exact and few rows are shuffled whole.
    Tables sharing a schema are unioned first, so a row repeated across them counts as a repeat.
    """
    use_utc(spark)
    by_schema: dict = {}
    for fleet in FLEETS:
        for _, df in landed_tables(spark, folder, fleet):
            key = df.schema.simpleString()
            by_schema[key] = df if key not in by_schema else by_schema[key].unionByName(df)
    out = None
    for df in by_schema.values():
        cols = [f"`{c}`" for c in df.columns]
        hashed = df.withColumn("_hash", F.xxhash64(*cols))
        seen = hashed.groupBy(FILE_NAME, "_hash").agg(F.count(F.lit(1)).alias("_copies"))
        once = seen.where("_copies = 1").select(FILE_NAME, "_copies")
        repeated = hashed.join(seen.where("_copies > 1").select(FILE_NAME, "_hash"), [FILE_NAME, "_hash"], "left_semi")
        repeated = repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).select(FILE_NAME, "_copies")
        part = once.unionByName(repeated)
        out = part if out is None else out.unionByName(part)
    return (
        out.groupBy(FILE_NAME)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(FILE_NAME, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
    )


def folder_schemas(spark: SparkSession, folder: str, glob: str = "*.parquet") -> list[tuple[str, T.StructType]]:
    """``(file base name, schema as Spark reads it)`` for every file of a landing folder.

    Footers are fingerprinted on the executors; Spark reads one footer per
    distinct schema.
    """
    from tripflow.sources.landing import group_by_schema, list_files, literal_path

    paths = sorted(r["path"] for r in list_files(spark, folder, glob).select("path").collect())
    out = []
    for group in group_by_schema(spark, paths):
        schema = spark.read.option("mergeSchema", "false").parquet(literal_path(group[0])).schema
        out.extend((p.rstrip("/").rsplit("/", 1)[-1], schema) for p in group)
    return out


def folder_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a landing folder with its columns' positions, names and types, as stored."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, schema in folder_schemas(spark, folder)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "file_name string, position int, column_name string, data_type string"
    )


def folder_drift_report(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    """Columns of a landing folder's files that disagree with the fleet's bronze schema."""
    rows = [
        (fleet.name, name, c, issue, ft, tt)
        for name, schema in folder_schemas(spark, folder)
        for c, issue, ft, tt in drift_issues(schema, fleet.target_schema)
    ]
    return spark.createDataFrame(
        rows, "fleet string, file_name string, column_name string, issue string, file_type string, target_type string"
    )


def path_profile(spark: SparkSession, path: str, fleet: Fleet | None = None) -> DataFrame:
    """Rows, NULLs, numeric statistics and time range of every column of a landing folder or a single file.

    Names match ignoring case and are spelt as in the fleet's bronze table, or else as in the first file
    that has them. Values count as the files store them, numbers of any type as DOUBLE; a file without a
    column counts as NULLs. A path without any Parquet file is an error. Each distinct schema is one scan,
    and all of them go into one aggregation.
    """
    from tripflow.sources.landing import group_by_schema, list_files, literal_path

    use_utc(spark)
    paths = sorted(r["path"] for r in list_files(spark, literal_path(path)).select("path").collect())
    if not paths:
        raise FileNotFoundError(f"no Parquet file in {path}")
    groups = [spark.read.option("mergeSchema", "false").parquet(*map(literal_path, g)) for g in group_by_schema(spark, paths)]
    spelt = {f.name.lower(): f.name for f in fleet.target_schema.fields} if fleet else {}
    columns = list(dict.fromkeys(f.name.lower() for rows in groups for f in rows.schema.fields))
    for f in (f for rows in groups for f in rows.schema.fields):
        spelt.setdefault(f.name.lower(), f.name)

    kinds = {"null": (T.DataType, "boolean"), "number": (T.NumericType, "double"), "time": ((T.TimestampType, T.TimestampNTZType), "timestamp")}
    used = {(kind, f.name.lower()) for rows in groups for f in rows.schema.fields for kind, (types, _) in kinds.items() if isinstance(f.dataType, types)}

    def values(rows: DataFrame) -> DataFrame:
        fields = {f.name.lower(): f for f in rows.schema.fields}
        found = []
        for i, name in enumerate(columns):
            f = fields.get(name)
            value = F.col(f"`{f.name}`") if f else F.lit(None)
            for kind, (types, stored) in kinds.items():
                if (kind, name) in used:
                    part = value.isNull() if kind == "null" else value if f and isinstance(f.dataType, types) else F.lit(None)
                    found.append(part.cast(stored).alias(f"{kind}{i}"))
        return rows.select(*found)

    both = values(groups[0])
    for rows in groups[1:]:
        both = both.unionByName(values(rows))
    statistics = {
        "nulls": ("null", F.count_if), "mean": ("number", F.avg), "stddev": ("number", F.stddev_samp),
        "min_value": ("number", F.min), "max_value": ("number", F.max), "earliest": ("time", F.min), "latest": ("time", F.max),
    }
    aggregates = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for i, name in enumerate(columns):
        parts = []
        for key, (kind, aggregate) in statistics.items():
            if (kind, name) in used:
                aggregates.append(aggregate(F.col(f"{kind}{i}")).alias(f"{key}{i}"))
                parts.append(F.col(f"{key}{i}").alias(key))
            else:
                parts.append(F.lit(None).cast(kinds[kind][1]).alias(key))
        structs.append(F.struct(F.lit(spelt[name]).alias("column_name"), F.col("rows"), *parts))
    return both.agg(*aggregates).select(F.inline(F.array(*structs)))
