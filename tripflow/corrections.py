"""Corrections of stored bronze tables: take a landing file back, replace it, or give a rescued column a type.

Each one rewrites only the batches it touches, as a new batch, and one entry of the table's log puts that in
their place (:mod:`tripflow.streaming.batch_log`). Until then the old rows count; an interrupted
correction can simply be run again. The next refresh, of any style, brings silver and gold in line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import RESCUE_COLUMN, Fleet, parse_ddl
from tripflow.operators.rescue import ident
from tripflow.pipeline import Lakehouse
from tripflow.session import use_utc
from tripflow.sources.landing import base_name, list_files, read_landing_paths
from tripflow.streaming.batch_log import RELEASED, WITHDRAWN, add_entry
from tripflow.streaming.ingest import (
    BATCH_COLUMN,
    as_stored,
    bronze_location,
    bronze_log,
    read_bronze,
    replace_batches,
)


def _touched(rows: DataFrame, condition: Column) -> list[int]:
    """The batches with such rows."""
    return sorted(r[0] for r in rows.where(condition).select(BATCH_COLUMN).distinct().collect())


def withdraw_file(spark: SparkSession, lake: Lakehouse, file_name: str) -> bool:
    """Take the rows of a landing file back out of bronze, and remember not to ingest it again.

    Rows of other files stay as they are, also if they equal withdrawn ones. False, and no change, if no
    bronze table has rows of the file.
    """
    use_utc(spark)
    found = False
    for fleet in lake.fleets:
        rows = read_bronze(spark, lake.root, fleet, with_batch=True)
        from_file = base_name("source_file") == file_name
        if touched := _touched(rows, from_file):
            rest = rows.where(F.col(BATCH_COLUMN).isin(touched) & ~from_file)
            replace_batches(spark, lake.root, fleet, touched, rest, {file_name: WITHDRAWN})
            found = True
    return found


def release_file(spark: SparkSession, lake: Lakehouse, file_name: str) -> bool:
    """Let a held landing file into silver and gold, from the next refresh on. False, and no change, if it isn't held."""
    found = False
    for fleet in lake.fleets:
        if file_name in bronze_log(spark, lake.root, fleet).held:
            add_entry(spark, bronze_location(lake.root, fleet), files={file_name: RELEASED})
            found = True
    return found


def replace_file(spark: SparkSession, lake: Lakehouse, fleet: Fleet, file_name: str) -> None:
    """Read a landing file again that was uploaded anew under its name, in place of the rows it brought before.

    A withdrawn or never ingested file is taken in. Rows of other files stay as they are.
    """
    use_utc(spark)
    paths = [r["path"] for r in list_files(spark, lake.landing_dir(fleet)).where(base_name("path") == file_name).collect()]
    if not paths:
        raise FileNotFoundError(f"{file_name} is not in {lake.landing_dir(fleet)}")
    rows = read_bronze(spark, lake.root, fleet, with_batch=True)
    from_file = base_name("source_file") == file_name
    touched = _touched(rows, from_file)
    now = as_stored(fleet, bronze_log(spark, lake.root, fleet))
    new = read_landing_paths(spark, paths, now).withColumn("ingestion_at", F.current_timestamp())
    rest = rows.where(F.col(BATCH_COLUMN).isin(touched) & ~from_file).drop(BATCH_COLUMN)
    replace_batches(spark, lake.root, fleet, touched, rest.unionByName(new), {file_name: None})


def add_rescued_column(spark: SparkSession, lake: Lakehouse, fleet: Fleet, column: str) -> None:
    """Give bronze a column, such as ``"cbd_congestion_fee double"``, that so far was only rescued as JSON.

    Stored rows get the rescued value and lose its key; no landing file is read. Files ingested later fill
    the column directly. A value that can't be read as the type stays rescued. Adding a column that
    the table has changes nothing.
    """
    use_utc(spark)
    log = bronze_log(spark, lake.root, fleet)
    (field,) = parse_ddl(column).fields
    if field.name.lower() in {name.lower() for name in as_stored(fleet, log).target_schema.fieldNames()}:
        return
    key, kind = "'" + field.name.lower().replace("\\", "\\\\").replace("'", "\\'") + "'", field.dataType.simpleString()
    rows = read_bronze(spark, lake.root, fleet, with_batch=True)
    touched = _touched(rows, F.contains(F.lower(RESCUE_COLUMN), F.lit(f'"{field.name.lower()}":')))
    # As variants, the other values keep their JSON types.
    parsed = rows.where(F.col(BATCH_COLUMN).isin(touched)).withColumn("__kept", F.expr(f"from_json({RESCUE_COLUMN}, 'map<string,variant>')"))
    value = f"try_variant_get(get(map_values(map_filter(__kept, (k, v) -> lower(k) = {key})), 0), '$', '{kind}')"
    parsed = parsed.withColumn(field.name, F.expr(value))
    rest = f"nullif(to_json(map_filter(__kept, (k, v) -> lower(k) != {key})), '{{}}')"
    rescued = F.expr(f"if({ident(field.name)} IS NULL, {RESCUE_COLUMN}, {rest})")
    replace_batches(spark, lake.root, fleet, touched, parsed.withColumn(RESCUE_COLUMN, rescued), columns=[column])
