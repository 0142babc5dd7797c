"""Layer tables: where they live, how they are written and documented.

Every layer table lives under a lakehouse root (``<root>/<layer>/<table>``) and
is registered in the session catalog as ``<layer>.<table>``. A rebuilt table
is published as a new version folder beside the old ones and the catalog name
is then pointed at it, so readers switch from one complete version to the
next and never see a half-written table; nothing earlier is deleted (old
versions are kept for rollback until an operator removes them). The catalog
name is a view with every comment, replaced in one step.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import create_layers, files_kept_open


def table_location(root: str, table: str) -> str:
    layer, name = table.split(".", 1)
    return f"{root.rstrip('/')}/{layer}/{name}"


def with_comments(df: DataFrame, comments: dict) -> DataFrame:
    """Attach column comments as field metadata, keeping column order."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in comments:
            meta = dict(f.metadata or {})
            meta["comment"] = comments[f.name]
            c = c.alias(f.name, metadata=meta)
        cols.append(c)
    return df.select(*cols)


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_if_there(
    spark: SparkSession, location: str, schema: T.StructType | str | None = None, merge: bool = False
) -> DataFrame | None:
    """The Parquet folder, or None while it doesn't exist or holds no data file.

    Its columns are those of ``schema``, else those of one file or, with ``merge``, of all files.

    Any other trouble, such as a damaged file, is raised: data that can't be read isn't data that isn't there.
    """
    try:
        reader = spark.read.option("mergeSchema", merge)
        return (reader.schema(schema) if schema else reader).parquet(location)
    except AnalysisException as e:
        # A stream's folder without data files has no error condition, only this text.
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or str(e).startswith("Unable to infer schema"):
            return None
        raise


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: T.StructType,
    comment: str | None = None,
    column_comments: dict | None = None,
    only: str = "",
    merge: bool = False,
) -> None:
    """Point the catalog name at the Parquet folder, with table and column comments.

    ``only`` is a condition on the stored columns that the table's rows meet. With ``merge``, older files
    may lack columns, which are then NULL.

    The name is a view, which is replaced in one step: it always resolves, to the
    old folder or to the new one. A folder without data files is an empty table.
    """
    create_layers(spark, (table.split(".", 1)[0],))
    comments = dict(column_comments or {})
    stored = read_if_there(spark, location, merge=merge)
    there = stored is not None
    known = {c.lower() for c in stored.columns} if there else set()
    names, values = [], []
    for f in schema.fields:
        name, text = f"`{f.name}`", comments.get(f.name) or (f.metadata or {}).get("comment")
        names.append(name + (f" COMMENT {_sql_text(text)}" if text else ""))
        values.append(f"CAST({name if f.name.lower() in known else 'NULL'} AS {f.dataType.simpleString()}) AS {name}")
    folder = location.replace("`", "``")
    options = " WITH (mergeSchema = true)" if merge else ""
    source = f"FROM parquet.`{folder}`{options}" + (f" WHERE {only}" if only else "") if there else "WHERE false"
    about = f" COMMENT {_sql_text(comment)}" if comment else ""
    spark.sql(f"CREATE OR REPLACE VIEW {table} ({', '.join(names)}){about} AS SELECT {', '.join(values)} {source}")


VERSIONS = "_versions"


def publish_version(
    df: DataFrame, location: str, partition_by: tuple[str, ...] = (), options: dict | None = None, gathered: bool = False
) -> str:
    """Write ``df`` as a new version folder under ``location`` and record it; returns its path.

    Version folders are hidden from plain listings of ``location`` (their names
    start with an underscore) and ordered by their UTC timestamp prefix; the
    record of versions is only ever appended to. ``gathered`` says that the rows of a partition already lie in few tasks.
    """
    spark = df.sparkSession
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000)) + f"{now % 1_000_000_000:09d}"
    version = stamp + "-" + uuid.uuid4().hex[:12]
    path = f"{location.rstrip('/')}/_v{version}"
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)  # else every task writes a file into each partition it holds
    writer = df.write.mode("errorifexists")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        with files_kept_open(spark):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    record = spark.createDataFrame([(version, path)], "version string, path string")
    record.repartition(1).write.mode("append").parquet(f"{location.rstrip('/')}/{VERSIONS}")
    return path


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Path of the newest published version under ``location``, or None."""
    versions = read_if_there(spark, f"{location.rstrip('/')}/{VERSIONS}")
    if versions is None:
        return None
    row = versions.orderBy(F.col("version").desc()).select("path").first()
    return None if row is None else row["path"]


def read_version(spark: SparkSession, table: str, root: str) -> DataFrame:
    """A rebuilt table as last published below ``root``, without a catalog; an error if it never was."""
    path = latest_version(spark, table_location(root, table))
    if path is None:
        raise FileNotFoundError(f"{table} has no published version below {root}")
    return spark.read.parquet(path)


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    root: str,
    comment: str | None = None,
    column_comments: dict | None = None,
    partition_by: tuple[str, ...] = (),
    gathered: bool = False,
) -> DataFrame:
    """Replace a materialized table's content with ``df`` and return it as stored.

    The new content is published as a new version and the catalog name is
    pointed at it once the write has succeeded; a failed refresh leaves the
    previous version in place.
    """
    out = with_comments(df, column_comments or {})
    path = publish_version(out, table_location(root, table), partition_by, gathered=gathered)
    register_table(spark, table, path, out.schema, comment, column_comments)
    return read_table(spark, table, [f.name for f in df.schema.fields])


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A layer table in its documented column order, without hidden bookkeeping columns."""
    df = spark.table(table)
    if columns is None:
        columns = [c for c in df.columns if not c.startswith("_batch")]
    return df.select(*[f"`{c}`" for c in columns])


def table_documentation(spark: SparkSession, tables: list[tuple[str, list[str]]]) -> DataFrame:
    """Documented schema of layer tables: position, name, type, column and table comment.

    ``tables`` lists each table with its documented column order; catalog
    metadata only, a few rows per table.
    """
    rows = []
    for table, columns in tables:
        meta = spark.catalog.getTable(table)
        by_name = {c.name: c for c in spark.catalog.listColumns(table)}
        schema = {f.name: f for f in spark.table(table).schema.fields}
        for pos, name in enumerate(columns, start=1):
            col = by_name.get(name)
            field = schema.get(name)
            comment = (col.description if col is not None else None) or (
                field.metadata.get("comment") if field is not None else None
            )
            rows.append(
                (table, pos, name, field.dataType.simpleString() if field else None, comment, meta.description)
            )
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("table_comment", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
