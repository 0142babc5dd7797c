"""One-call refreshes of the whole pipeline, from landing folders to gold.

A :class:`Lakehouse` names the landing folder of each fleet, the root folder of
the layer tables and the folder of stream checkpoints (both on shared storage;
a table and its checkpoint are created and reset together). Three refresh
styles are offered:

* :func:`refresh_all_layers` ingests new files into bronze, then rebuilds both
  silver tables and gold from scratch (materialized views);
* :func:`refresh_incremental` ingests new files, then merges only the bronze
  batches gold has not seen into silver and gold;
* :func:`refresh_streams` ingests new files with the arrival audit and drift
  alerts, then advances the silver/gold append streams and the running
  aggregates.

Every refresh can be rerun after a failure: bronze batches replace their own
partition, merges overwrite the partitions of the batches they merge, and
streams resume from their checkpoints. Styles may alternate on one lake: each
keeps its own silver and gold folders and its own record of the bronze batches
it has seen, and the catalog names show the tables refreshed last.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import FLEETS, GOLD_COMMENTS, GOLD_TABLE, GOLD_TABLE_COMMENT, SILVER_COMMENTS, Fleet
from tripflow.operators.layers import GOLD_COLUMNS, SILVER_COLUMNS, enrich_gold, gather_months, silver_keep, silver_projection
from tripflow.plans.refresh import GOLD_PARTITIONS, gold_table, refresh_gold, refresh_silver
from tripflow.session import create_layers, files_kept_open, use_utc
from tripflow.streaming import layers as streams
from tripflow.streaming import monitors
from tripflow.streaming.ingest import (
    BATCH_COLUMN,
    bronze_log,
    in_batches,
    log_batches,
    logged_batches,
    read_bronze,
    register_bronze,
    start_ingest,
)
from tripflow.tables import read_if_there, read_table, register_table, table_location, with_comments
from tripflow.streaming.layers import GOLD_BATCH_KEY, batch_key, batch_keys
from tripflow.streaming.screening import hold_suspect_files


@dataclass(frozen=True)
class Lakehouse:
    landing: dict  # fleet name -> landing folder
    root: str
    checkpoints: str
    # Bounds the files one ingestion micro-batch takes on; a backlog is worked off
    # in several batches within one refresh. None bounds their bytes instead.
    max_files_per_trigger: int | None = None
    fleets: tuple = field(default=FLEETS)
    # A landing file with a larger share of rows that fail silver's rules is kept out of silver and gold
    # until someone releases it (see tripflow.streaming.screening). None holds no file.
    most_failing: float | None = None

    def landing_dir(self, fleet: Fleet) -> str:
        return self.landing[fleet.name]


def refresh_bronze(spark: SparkSession, lake: Lakehouse, with_monitors: bool = False) -> dict:
    """Ingest the new landing files of every fleet; returns batches ingested per fleet."""
    use_utc(spark)
    create_layers(spark)
    mons = (monitors.file_arrival_audit(lake.root), monitors.schema_drift_alerts(lake.root)) if with_monitors else ()
    done = {fleet.name: [] for fleet in lake.fleets}
    queries = [
        start_ingest(
            spark, fleet, lake.landing_dir(fleet), lake.root, lake.checkpoints, mons, lake.max_files_per_trigger,
            done[fleet.name],
        )
        for fleet in lake.fleets
    ]
    streams.await_all(queries)
    if lake.most_failing is not None:
        hold_suspect_files(spark, lake.root, lake.fleets, lake.most_failing)
    for fleet in lake.fleets:
        register_bronze(spark, lake.root, fleet)
    return {name: len(batches) for name, batches in done.items()}


def merged_location(root: str, table: str) -> str:
    """Where incremental refreshes merge a layer table; each refresh style has folders of its own."""
    return f"{table_location(root, table)}/merged"


def refresh_all_layers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Refresh bronze, rebuild both silvers, then gold; returns gold as stored."""
    refresh_bronze(spark, lake)
    for fleet in lake.fleets:
        refresh_silver(spark, fleet, read_bronze(spark, lake.root, fleet, held=False), lake.root)
    return refresh_gold(spark, lake.root)


def refresh_incremental(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Ingest new files, then merge only unmerged bronze batches into silver and gold.

    Silver and gold are partitioned by the bronze batch they came from (a
    hidden column). New batches are found from two small append-only logs --
    the batches ingestion wrote and the batches already merged into gold -- so
    no table is scanned to find them. The
    merge of all new batches is one write per table with dynamic partition
    overwrite, so an interrupted merge is repaired by running it again, and
    rows merged before keep their ``processed_at`` and ``updated_at``.
    """
    refresh_bronze(spark, lake)
    gold_loc = merged_location(lake.root, GOLD_TABLE)
    merged = logged_batches(spark, gold_loc)
    new_gold = None
    merging: list[str] = []
    for fleet in lake.fleets:
        current = bronze_log(spark, lake.root, fleet).published
        todo = sorted(i for i in current if f"{fleet.name}-{i}" not in merged)
        silver_loc = merged_location(lake.root, fleet.silver_table)

        def register() -> None:
            register_table(
                spark, fleet.silver_table, silver_loc, streams.SILVER_SCHEMA, fleet.table_comment_silver, SILVER_COMMENTS,
                only=in_batches(current),
            )

        if not todo:
            register()
            continue
        fresh = read_bronze(spark, lake.root, fleet, with_batch=True).where(F.col(BATCH_COLUMN).isin(todo))
        silver = fresh.where(silver_keep(fleet)).select(*silver_projection(fleet), BATCH_COLUMN)
        _overwrite_partitions(with_comments(silver.hint("rebalance", BATCH_COLUMN), SILVER_COMMENTS), silver_loc, BATCH_COLUMN)
        register()
        stored = read_if_there(spark, silver_loc)
        if stored is None:  # no row passed the silver rules so far
            merging.extend(f"{fleet.name}-{i}" for i in todo)
            continue
        written = stored.where(F.col(BATCH_COLUMN).isin(todo))
        part = written.select(*SILVER_COLUMNS, batch_key(fleet))
        new_gold = part if new_gold is None else new_gold.unionByName(part)
        merging.extend(f"{fleet.name}-{i}" for i in todo)
    if new_gold is not None:
        gold = enrich_gold(gather_months(new_gold, GOLD_BATCH_KEY), keep=(GOLD_BATCH_KEY,))
        _overwrite_partitions(with_comments(gold, GOLD_COMMENTS), gold_loc, *GOLD_PARTITIONS, GOLD_BATCH_KEY)
    if merging:
        # Recorded only after the write succeeded; a crash before re-merges these batches.
        log_batches(spark, gold_loc, merging)
    register_table(
        spark, GOLD_TABLE, gold_loc, _gold_schema(spark), GOLD_TABLE_COMMENT, GOLD_COMMENTS,
        only=in_batches(batch_keys(spark, lake.root), GOLD_BATCH_KEY),
    )
    return read_table(spark, GOLD_TABLE, list(GOLD_COLUMNS))


def _gold_schema(spark: SparkSession) -> T.StructType:
    return enrich_gold(spark.createDataFrame([], streams.SILVER_SCHEMA)).select(*GOLD_COLUMNS).schema


def _overwrite_partitions(df: DataFrame, location: str, *columns: str) -> None:
    """Replace only the partitions of ``columns`` present in ``df``, whose rows should lie in few tasks."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with files_kept_open(df.sparkSession):
        writer.partitionBy(*columns).parquet(location)


def refresh_streams(spark: SparkSession, lake: Lakehouse) -> None:
    """Ingest new files (with audit and drift alerts), then advance every downstream stream."""
    refresh_bronze(spark, lake, with_monitors=True)
    first = streams.append_silver(spark, lake.root, lake.checkpoints) + [
        streams.update_monthly_revenue(spark, lake.root, lake.checkpoints),
        streams.update_hourly_passengers(spark, lake.root, lake.checkpoints),
        streams.update_rejection_counts(spark, lake.root, lake.checkpoints),
    ]
    streams.await_all(first)
    # Gold reads the silver sinks, so it runs once this refresh's silver rows are committed.
    streams.await_all([streams.append_gold(spark, lake.root, lake.checkpoints)])
    for fleet in lake.fleets:
        register_table(
            spark, fleet.silver_table, streams.silver_stream_location(lake.root, fleet), streams.SILVER_SCHEMA,
            fleet.table_comment_silver, SILVER_COMMENTS, only=in_batches(bronze_log(spark, lake.root, fleet).published),
        )
    location = streams.appended_location(lake.root, GOLD_TABLE)
    register_table(
        spark, GOLD_TABLE, location, _gold_schema(spark), GOLD_TABLE_COMMENT, GOLD_COMMENTS,
        only=in_batches(batch_keys(spark, lake.root), GOLD_BATCH_KEY),
    )
    streams.register_running_totals(spark, lake.root)


__all__ = ["Lakehouse", "gold_table", "refresh_all_layers", "refresh_bronze", "refresh_incremental", "refresh_streams"]
