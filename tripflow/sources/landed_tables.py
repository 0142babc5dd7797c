"""Landed trips stored as tables.

Besides landing folders of one file per month, trips can arrive as Parquet
tables that each hold one or more landing files: every row carries
``file_name``, the base name of the landing file it belongs to, and the rows
with one ``file_name`` form that file. One table has one schema, so each table
is one schema group for :func:`tripflow.operators.rescue.conform_to_target`;
the tables of a fleet are conformed and unioned by name. A file spread over
several tables is the union of its rows.

This is the batch path of the pipeline: bronze, silver, gold and every report
derived from it stay one lazy plan, so Catalyst prunes columns and pushes the
report filters into the Parquet scans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import Fleet
from tripflow.operators.rescue import conform_expressions, ident

FILE_NAME = "file_name"

# Tables that hold each fleet's landed trips, by base name.
LANDED_TABLES = {
    "yellow": ("yellow_trips", "yellow_trips_jan", "yellow_trips_jun"),
    "green": ("green_trips", "green_trips_jan"),
}

LANDING_FILES_TABLE = "landing_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder; Spark's error names the path if it doesn't exist."""
    return spark.read.parquet(table_path(folder, name))


def landed_tables(spark: SparkSession, folder: str, fleet: Fleet) -> list[tuple[str, DataFrame]]:
    """``(table name, DataFrame)`` for each landed table of the fleet; all must exist.

    The tables' footers are read concurrently: resolving a table is driver-side
    metadata work that would otherwise run one table after another.
    """
    names = LANDED_TABLES[fleet.name]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = list(pool.map(lambda n: read_table(spark, folder, n), names))
    return list(zip(names, frames))


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing file: file_name, fleet, data_month, modified_at, landed_at."""
    return read_table(spark, folder, LANDING_FILES_TABLE)


def bronze_from_tables(spark: SparkSession, folder: str, fleet: Fleet, ingestion_at: str = "current_timestamp()"):
    """Bronze rows built in one batch from the landed tables.

    ``source_file`` is the landing file's base name; the file's modification time
    is not stored in the tables, so ``source_file_modified_at`` is NULL here (the
    streaming ingestion of landing folders fills it). Each table is one
    projection: conform, rescue and lineage together.
    """
    lineage = [
        f"{ident(FILE_NAME)} AS source_file",
        "CAST(NULL AS TIMESTAMP) AS source_file_modified_at",
        f"{ingestion_at} AS ingestion_at",
    ]
    out = None
    for _, df in landed_tables(spark, folder, fleet):
        exprs = conform_expressions(df.schema, fleet.target_schema, passthrough=(FILE_NAME,))
        exprs = [e for e in exprs if e != ident(FILE_NAME)] + lineage
        part = df.selectExpr(*exprs)
        out = part if out is None else out.unionByName(part)
    return out


def raw_file_rows(spark: SparkSession, folder: str, fleet: Fleet, columns: dict[str, T.DataType]) -> DataFrame:
    """Chosen landing columns of every file as stored, read as the given types.

    Columns are matched by name ignoring case; a column a table lacks is NULL.
    Used by profiles that read values as the files hold them (for example
    passenger_count as DOUBLE whether the file stores BIGINT or DOUBLE).
    """
    out = None
    for _, df in landed_tables(spark, folder, fleet):
        lower = {c.lower(): c for c in df.columns}
        sel = [F.col(FILE_NAME)]
        for name, dtype in columns.items():
            src = lower.get(name.lower())
            sel.append((F.col(f"`{src}`").cast(dtype) if src else F.lit(None).cast(dtype)).alias(name))
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out
