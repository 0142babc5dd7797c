"""Landing files uploaded again under another name: found by their rows, and kept out of bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.corrections import withdraw_file
from tripflow.operators.rescue import ident
from tripflow.pipeline import Lakehouse
from tripflow.session import use_utc
from tripflow.sources.landing import LINEAGE, base_name, group_by_schema, list_files, read_group
from tripflow.streaming.batch_log import WITHDRAWN, add_entry
from tripflow.streaming.ingest import bronze_location, is_readable
from tripflow.tables import read_if_there, table_location

CONTENTS_TABLE = "bronze.landing_contents"
CONTENTS = "fleet string, file_name string, rows bigint, content string, copy_of string"


def file_contents(rows: DataFrame) -> DataFrame:
    """file_name, rows and content of each file among the raw rows of files with one schema.

    Files have equal contents if they have the same columns and rows, in any order. Every row counts with two
    64-bit hashes, which are summed, so repeats matter and order doesn't. Names are compared without case and
    numbers as DOUBLE.
    """
    parts = []
    for field in sorted((f for f in rows.schema if f.name not in LINEAGE), key=lambda f: f.name.lower()):
        value = F.col(ident(field.name))
        parts += [F.lit(field.name.lower()), value.cast("double") if isinstance(field.dataType, T.NumericType) else value]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy(base_name("source_file").alias("file_name")).agg(F.count("*").alias("rows"), F.concat_ws(":", *sums).alias("content"))


def known_files(spark: SparkSession, root: str) -> DataFrame:
    """fleet, file_name, rows, content and copy_of (NULL for an original) of every file looked at so far."""
    stored = read_if_there(spark, table_location(root, CONTENTS_TABLE), CONTENTS)
    return spark.createDataFrame([], CONTENTS) if stored is None else stored


def leave_out_copies(spark: SparkSession, lake: Lakehouse) -> dict[str, str]:
    """Keep new landing files out of bronze whose contents an earlier one has; returns the original of each copy.

    Call it before a refresh. Each file is read once, when it is new; of files that are new together, the first
    by name is the original. A copy that a refresh has already ingested is withdrawn. Damaged files wait
    until they are whole. After an interruption, the next call finishes the work.
    """
    use_utc(spark)
    copies = {}
    for fleet in lake.fleets:
        known = {r["file_name"]: r for r in known_files(spark, lake.root).where(F.col("fleet") == fleet.name).collect()}
        paths = list_files(spark, lake.landing_dir(fleet)).select("path", base_name("path").alias("name")).collect()
        paths, damaged, found = sorted(r["path"] for r in paths if r["name"] not in known), [], []
        for group in group_by_schema(spark, paths, damaged) if paths else ():
            try:
                found += file_contents(read_group(spark, group)).collect()
            except Exception as e:
                if "FAILED_READ_FILE" not in str(e):
                    raise
                if whole := [p for p in group if is_readable(spark, p)]:
                    found += file_contents(read_group(spark, whole)).collect()
        originals = {r["content"]: name for name, r in known.items() if r["copy_of"] is None}
        new = []
        for r in sorted(found, key=lambda r: r["file_name"]):
            first = originals.setdefault(r["content"], r["file_name"])
            new.append((fleet.name, *r, None if first == r["file_name"] else first))
        for _, name, _, _, first in new:
            if first and not withdraw_file(spark, lake, name):
                add_entry(spark, bronze_location(lake.root, fleet), files={name: WITHDRAWN})
        if new:
            spark.createDataFrame(new, CONTENTS).coalesce(1).write.mode("append").parquet(table_location(lake.root, CONTENTS_TABLE))
        copies |= {name: first for _, name, _, _, first in new if first}
    return copies
