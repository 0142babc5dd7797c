"""Incremental bronze ingestion of a landing folder.

A Structured Streaming file source over the folder (``binaryFile`` format,
selecting only the path, so contents are never read by the stream) tracks
which files were ingested in its checkpoint. ``trigger(availableNow=True)``
processes what has landed and stops: a refresh on demand. Each micro-batch:

1. collects its new paths (bounded by the size of the files, or by their number);
2. splits them into schema groups from footers read on the executors;
3. reads each group with Spark's Parquet reader and conforms it to the
   fleet's fixed schema, rescuing misfit values;
4. overwrites the partition ``_batch_id=<id>`` of the bronze folder.

A batch replayed after a crash has the same id and the same files, so it
replaces its own partition instead of adding rows twice. Files already seen
are never read again, even if rewritten in place, and ``maxFileAge`` is set
far in the past so backfilled files with old modification times are still
picked up. Optional monitors run after each batch on the rows it wrote.

A damaged file doesn't stop the others. It is noted in the table's log, and every
refresh tries it again until it has been uploaded whole. Rows count once the
log names their batch (:mod:`tripflow.streaming.batch_log`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import FLEETS, RESCUE_COLUMN, Fleet
from tripflow.plans.refresh import bronze_columns, bronze_comments
from tripflow.sources.landing import BINARY_FILE_SCHEMA, base_name, list_files, literal_path, read_landing_groups
from tripflow.streaming.batch_log import BATCH_LOG, DAMAGED, HELD, LogState, add_entry, new_batch_id, read_log
from tripflow.tables import read_if_there, register_table, table_location, with_comments

BATCH_COLUMN = "_batch_id"
# Bytes of a Parquet row group of bronze. One task reads a row group at least, so that the trips of a single large
# file are still read by many tasks.
ROW_GROUP_BYTES = 16 << 20
NO_FILE_AGE_LIMIT = "36500d"
# Landing files of one batch together, unless a single one is larger. A correction rewrites the batches it touches, so
# a large file should not share its batch with all others.
BATCH_BYTES = 256 << 20


@dataclass(frozen=True)
class BatchContext:
    """What a monitor sees of one ingestion micro-batch."""

    fleet: Fleet
    batch_id: int
    paths: list
    rows: DataFrame  # the bronze rows the batch wrote, as stored
    groups: list  # (paths, file schema) for each schema group of the batch


Monitor = Callable[[SparkSession, BatchContext], None]


def bronze_location(root: str, fleet: Fleet) -> str:
    return table_location(root, fleet.bronze_table)


def checkpoint_location(checkpoints: str, name: str) -> str:
    return f"{checkpoints.rstrip('/')}/{name}"


def landing_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet", max_files: int | None = None):
    """New files of a landing folder as a stream of ``(path, modificationTime)``.

    A batch takes ``max_files`` files at most, or else files of ``BATCH_BYTES`` together, and always at least one.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(landing_dir).select("path", "modificationTime")


def bronze_schema(fleet: Fleet) -> T.StructType:
    """Stored bronze schema: the fleet's columns, rescue, lineage, ingestion time and batch id."""
    extra = [
        T.StructField(RESCUE_COLUMN, T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_file_modified_at", T.TimestampType(), True),
        T.StructField("ingestion_at", T.TimestampType(), True),
        T.StructField(BATCH_COLUMN, T.IntegerType(), True),
    ]
    return T.StructType(list(fleet.target_schema.fields) + extra)


def ensure_bronze(spark: SparkSession, root: str, fleet: Fleet) -> None:
    """Create the fleet's empty bronze folder so streams over it can start before any file lands."""
    location = bronze_location(root, fleet)
    if read_if_there(spark, location) is not None:
        return
    empty = spark.createDataFrame([], bronze_schema(fleet))
    empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(location)


def bronze_log(spark: SparkSession, root: str, fleet: Fleet) -> LogState:
    return read_log(spark, bronze_location(root, fleet))


def as_stored(fleet: Fleet, log: LogState) -> Fleet:
    """The fleet with the columns added to its bronze table since it was configured."""
    return replace(fleet, columns_ddl=", ".join([fleet.columns_ddl, *log.columns]))


def read_bronze(spark: SparkSession, root: str, fleet: Fleet, with_batch: bool = False, held: bool = True) -> DataFrame:
    """The bronze rows as stored, in bronze column order (the batch id hidden unless asked).

    Empty (with the bronze schema) while no file has been ingested. ``held=False`` leaves out the rows of held files.
    """
    log = bronze_log(spark, root, fleet)
    fleet = as_stored(fleet, log)
    df = read_if_there(spark, bronze_location(root, fleet), bronze_schema(fleet))
    if df is None:
        df = spark.createDataFrame([], bronze_schema(fleet))
    cols = bronze_columns(fleet) + ([BATCH_COLUMN] if with_batch else [])
    return df.where(F.col(BATCH_COLUMN).isin(sorted(log.batches if held else log.published))).select(*cols)


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """fleet, total_amount, pickup_datetime and dropoff_datetime of all trips in the stored bronze tables.

    A missing table is an error here, for a profile of nothing would look like a result.
    """
    out = None
    for fleet in FLEETS:
        if read_if_there(spark, bronze_location(root, fleet), bronze_schema(fleet)) is None:
            raise FileNotFoundError(f"{fleet.bronze_table} does not exist below {root}")
        rows = read_bronze(spark, root, fleet).select(
            F.lit(fleet.name).alias("fleet"), "total_amount",
            F.col(fleet.pickup_column).alias("pickup_datetime"), F.col(fleet.dropoff_column).alias("dropoff_datetime"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def write_batch(spark: SparkSession, root: str, fleet: Fleet, rows: DataFrame, batch_id: int) -> str:
    """Store bronze rows as one batch, in place of what a failed attempt left; returns its folder.

    The rows don't count before the log names the batch.
    """
    target = f"{bronze_location(root, fleet)}/{BATCH_COLUMN}={batch_id}"
    stored = with_comments(rows.select(*bronze_columns(fleet)), bronze_comments(fleet))
    stored.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(target)
    return target


def replace_batches(spark: SparkSession, root: str, fleet: Fleet, touched: list[int], rows: DataFrame, files=None, columns=()) -> None:
    """Store ``rows`` as a new batch that replaces the touched ones; ``files`` has the new status of landing files.

    Each held file among them gets a batch of its own, which silver and gold can leave out.
    """
    log = bronze_log(spark, root, fleet)
    log.columns += columns
    stored, batch = as_stored(fleet, log), new_batch_id()
    files = {name: status or str(batch) for name, status in (files or {}).items()}
    apart = {name for name, old in log.held.items() if old in touched and name not in files}
    held = {name: new_batch_id() for name in sorted(apart | {name for name, status in files.items() if status == HELD})}
    file_name = base_name("source_file")
    for name, own in held.items():
        write_batch(spark, root, stored, rows.where(file_name == name), own)
    write_batch(spark, root, stored, rows.where(~file_name.isin(list(held))) if held else rows, batch)
    add_entry(spark, bronze_location(root, fleet), batch, touched, files, columns, held)
    register_bronze(spark, root, fleet)


def is_readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(literal_path(path)).write.format("noop").mode("overwrite").save()
    except Exception:
        return False
    return True


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _ingest_files(spark: SparkSession, fleet: Fleet, root: str, paths: list, batch_id: int, log: LogState) -> BatchContext | None:
    """Append the readable ones of ``paths`` as one batch and note the damaged ones; None if none is readable."""
    damaged: list[str] = []
    rows, groups = read_landing_groups(spark, paths, fleet, damaged)
    target = None
    if rows is not None:
        try:
            target = write_batch(spark, root, fleet, rows.withColumn("ingestion_at", F.current_timestamp()), batch_id)
        except Exception as e:
            # A footer can be whole and the rows before it not. Only then is it worth reading each file by itself.
            broken = [p for p in paths if p not in damaged and not is_readable(spark, p)] if "FAILED_READ_FILE" in str(e) else []
            if not broken:
                raise
            damaged += broken
            rows, groups = read_landing_groups(spark, [p for p in paths if p not in damaged], fleet)
            if rows is not None:
                target = write_batch(spark, root, fleet, rows.withColumn("ingestion_at", F.current_timestamp()), batch_id)
    bad = {_file_name(p) for p in damaged}
    status = {name: DAMAGED for name in bad if log.files.get(name) != DAMAGED}
    status |= {name: str(batch_id) for name in map(_file_name, paths) if name not in bad and log.files.get(name) == DAMAGED}
    if target or status:
        add_entry(spark, bronze_location(root, fleet), batch_id if target else None, files=status)
    if target is None:
        return None
    return BatchContext(fleet, batch_id, [p for p in paths if p not in damaged], spark.read.parquet(target), groups)


def log_batches(spark: SparkSession, location: str, batch_keys: list[str]) -> None:
    """Record batches as written under ``location``; a replay may record a batch twice."""
    record = spark.createDataFrame([(k,) for k in batch_keys], "batch string").withColumn(
        "logged_at", F.current_timestamp()
    )
    record.repartition(1).write.mode("append").parquet(f"{location.rstrip('/')}/{BATCH_LOG}")


def logged_batches(spark: SparkSession, location: str) -> set:
    """Keys of the batches recorded under ``location`` (empty when none)."""
    log = read_if_there(spark, f"{location.rstrip('/')}/{BATCH_LOG}")
    if log is None:
        return set()
    return {r[0] for r in log.select("batch").distinct().collect()}


def start_ingest(
    spark: SparkSession,
    fleet: Fleet,
    landing_dir: str,
    root: str,
    checkpoints: str,
    monitors: Sequence[Monitor] = (),
    max_files_per_trigger: int | None = None,
    processed: list | None = None,
):
    """Start the fleet's ingestion stream; it stops by itself once everything landed is processed.

    Files that were damaged before are tried first. Batch ids that ingested files are appended to ``processed``.
    """
    processed = [] if processed is None else processed
    ensure_bronze(spark, root, fleet)

    def ingest(paths: list, batch_id: int, log: LogState) -> None:
        ctx = _ingest_files(spark, as_stored(fleet, log), root, paths, batch_id, log) if paths else None
        if ctx is None:
            return
        for monitor in monitors:
            monitor(spark, ctx)
        processed.append(batch_id)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        log = bronze_log(spark, root, fleet)
        if batch_id in log.replaced:  # a replay of rows that were corrected since
            return
        # Withdrawn files stay out, and so do those that came with another batch once they were whole.
        open_to = (None, DAMAGED, str(batch_id))
        paths = sorted(r["path"] for r in batch_df.select("path").collect())
        ingest([p for p in paths if log.files.get(_file_name(p)) in open_to], batch_id, log)

    log = bronze_log(spark, root, fleet)
    if waiting := set(log.files_that_are(DAMAGED)):
        there = sorted(r["path"] for r in list_files(spark, landing_dir).select("path").collect())
        ingest([p for p in there if _file_name(p) in waiting], new_batch_id(), log)

    return (
        landing_stream(spark, landing_dir, max_files=max_files_per_trigger)
        .writeStream.queryName(f"ingest_{fleet.name}")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_location(checkpoints, f"bronze_{fleet.name}"))
        .trigger(availableNow=True)
        .start()
    )


def ingest_landing(
    spark: SparkSession,
    fleet: Fleet,
    landing_dir: str,
    root: str,
    checkpoints: str,
    monitors: Sequence[Monitor] = (),
    max_files_per_trigger: int | None = None,
) -> int:
    """Append the not-yet-ingested files of ``landing_dir`` to the fleet's bronze table.

    Runs until everything landed so far is processed, then stops. Returns the
    number of micro-batches that ingested files. Registers the table in the
    catalog with its comment once it has data.
    """
    processed: list = []
    query = start_ingest(spark, fleet, landing_dir, root, checkpoints, monitors, max_files_per_trigger, processed)
    query.awaitTermination()
    register_bronze(spark, root, fleet)
    return len(processed)


def register_bronze(spark: SparkSession, root: str, fleet: Fleet) -> None:
    """Point ``bronze.raw_<fleet>_taxi_tripdata`` at the batches of the bronze folder that count."""
    log = bronze_log(spark, root, fleet)
    fleet = as_stored(fleet, log)
    register_table(
        spark, fleet.bronze_table, bronze_location(root, fleet), bronze_schema(fleet), fleet.table_comment_bronze,
        bronze_comments(fleet), only=in_batches(log.batches), merge=bool(log.columns),
    )


def in_batches(batches, column: str = BATCH_COLUMN) -> str:
    """The SQL condition that a row belongs to one of the batches, given by id or by key."""
    listed = ", ".join(f"'{b}'" if isinstance(b, str) else str(b) for b in sorted(batches))
    return f"`{column}` IN ({listed})" if listed else "false"
