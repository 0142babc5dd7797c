"""The order of rows in stored bronze tables: filters on pickup time or on pickup zone read few blocks.

Rows are ordered along a snake: zones are cut into strips with about equal numbers of trips, and time runs
up one strip and down the next. A block, which is one row group of a Parquet file, is a piece of the snake, so it spans few zones
and a short time. Parquet keeps the least and greatest value of each block, by which readers skip it.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import Fleet
from tripflow.pipeline import Lakehouse
from tripflow.session import use_utc
from tripflow.sources.landing import list_files, opened
from tripflow.streaming.ingest import BATCH_COLUMN, bronze_location, bronze_log, read_bronze, replace_batches

TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
ZONE = "PULocationID"
#: Fewer blocks than this leave each with a large share of the table.
LEAST_BLOCKS = 144
ANY = (-(2**62), 2**62)


def snake_order(rows: DataFrame, zone: str, time: str, block_rows: int) -> DataFrame:
    """The same rows, one block in each partition. A busy zone gets a strip of its own and spreads over many blocks."""
    n, = rows.agg(F.count("*")).first()
    blocks = max(LEAST_BLOCKS, ceil(n / block_rows))
    parts = 2 * isqrt(blocks)
    found = rows.agg(F.percentile_approx(zone, [k / parts for k in range(1, parts)], 100 * parts)).first()[0] or []
    busy = {v for v in found if found.count(v) > 1}
    cuts = sorted({*found[1::2], *busy, *(v - 1 for v in busy)})
    strip = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(zone))) if cuts else F.lit(0)
    at = F.unix_micros(time)
    keys = {
        "__strip": strip,
        "__at": F.when(strip % 2 == 0, at).otherwise(-at),
        "__tie": F.xxhash64(*rows.columns),  # many rows may lack a time
    }
    return rows.withColumns(keys).repartitionByRange(blocks, *keys).sortWithinPartitions(*keys).drop(*keys)


def arrange_bronze(spark: SparkSession, lake: Lakehouse, fleet: Fleet, block_rows: int = 1_000_000) -> None:
    """Rewrite the fleet's stored bronze table in snake order; its rows stay as they are, and no landing file is read.

    The rows form a new batch, so the next incremental or streaming refresh brings them to silver and gold anew. Files ingested later
    lie beside them in the order they came, until the next call.
    """
    use_utc(spark)
    touched = sorted(bronze_log(spark, lake.root, fleet).batches)
    if not touched:
        return
    before = spark.conf.get(TIMESTAMP_TYPE)
    # The other type, INT96, has no least and greatest values.
    spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        rows = snake_order(read_bronze(spark, lake.root, fleet), ZONE, fleet.pickup_column, block_rows)
        replace_batches(spark, lake.root, fleet, touched, rows)
    finally:
        spark.conf.set(TIMESTAMP_TYPE, before)


def _block_ranges(columns: dict[str, str]):
    """Reads the footers of a batch of paths: the rows of each block and its range of days and of zones."""

    def read(batches):
        import pandas as pd
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for path in batch["path"]:
                with opened(path) as file:
                    footer = pq.read_metadata(file)
                for group in (footer.row_group(i) for i in range(footer.num_row_groups)):
                    for chunk in (group.column(i) for i in range(group.num_columns)):
                        if (name := columns.get(chunk.path_in_schema)) is None:
                            continue
                        kept = chunk.statistics
                        if kept is not None and kept.has_min_max:
                            ends = [v.toordinal() - 719163 if hasattr(v, "toordinal") else v for v in (kept.min, kept.max)]
                        elif kept is not None and kept.null_count == group.num_rows:
                            continue  # no value to look for
                        else:
                            ends = ANY
                        out.append((name, group.num_rows, *ends))
            yield pd.DataFrame(out, columns=["filter_column", "block_rows", "low", "high"])

    return read


def rows_read_by_filter(spark: SparkSession, root: str, fleet: Fleet) -> DataFrame:
    """For each pickup date and zone in the fleet's bronze table, its rows and the rows of all blocks that may hold it.

    Columns: filter_column ('pickup_date' or 'PULocationID'), filter_value, rows and rows_read.
    """
    use_utc(spark)
    folders = [f"{bronze_location(root, fleet)}/{BATCH_COLUMN}={batch}" for batch in sorted(bronze_log(spark, root, fleet).batches)]
    values = read_bronze(spark, root, fleet).select(
        F.unix_date(F.to_date(fleet.pickup_column)).cast("bigint").alias("pickup_date"), F.col(ZONE).cast("bigint").alias(ZONE)
    ).unpivot([], ["pickup_date", ZONE], "filter_column", "value").where("value IS NOT NULL")
    counted = values.groupBy("filter_column", "value").agg(F.count("*").alias("rows"))
    marks = counted.selectExpr("filter_column", "value", "1 AS step", "rows", "0L AS change")
    if folders:
        read = _block_ranges({fleet.pickup_column: "pickup_date", ZONE: ZONE})
        paths = list_files(spark, folders).select("path").repartition(spark.sparkContext.defaultParallelism)
        blocks = paths.mapInPandas(read, "filter_column string, block_rows bigint, low bigint, high bigint")
        # A block counts from its least value to its greatest, so running sums find the blocks of each value without a join.
        ends = F.expr("stack(2, low, 0, block_rows, high, 2, -block_rows) AS (value, step, change)")
        marks = marks.unionByName(blocks.select("filter_column", ends), allowMissingColumns=True)
    upto = Window.partitionBy("filter_column").orderBy("value", "step").rowsBetween(Window.unboundedPreceding, 0)
    return marks.withColumn("rows_read", F.sum("change").over(upto)).where("step = 1").selectExpr(
        "filter_column",
        "IF(filter_column = 'pickup_date', CAST(date_from_unix_date(CAST(value AS INT)) AS STRING), CAST(value AS STRING)) AS filter_value",
        "rows", "rows_read",
    )
