"""Drift-tolerant reading of landing folders.

A landing folder holds immutable monthly Parquet files whose schemas drift.
Reading it takes three Spark steps:

1. **List** the files with the ``binaryFile`` source, selecting only the path,
   so no content is read.
2. **Fingerprint** every file's footer on the executors (``mapInArrow`` with
   pyarrow), so footers are never fetched one by one on the driver. Only
   ``(path, fingerprint)`` pairs come back, one short row per file.
3. **Read** each group of files that share a fingerprint with Spark's own
   Parquet reader (vectorized, with pushdown and pruning), project it onto the
   fleet's fixed schema with :func:`tripflow.operators.rescue.conform_to_target`
   and union the groups by name.

Lineage comes from the hidden ``_metadata`` column, which must be selected
before the union because it no longer resolves afterwards.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import Fleet
from tripflow.operators.rescue import conform_to_target

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

FINGERPRINT_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), False), T.StructField("schema_key", T.StringType(), False)]
)

LINEAGE = ("source_file", "source_file_modified_at")
UNREAD = "unread:"


def list_files(spark: SparkSession, folder: str | list[str], glob: str = "*.parquet") -> DataFrame:
    """Files of a folder, or of several, as ``(path, modificationTime, length)``; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .load(folder)
        .select("path", "modificationTime", "length")
    )


def _local_path(path: str):
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None


def opened(path: str):
    """A context with the file as pyarrow reads it, wherever it lies."""
    local = _local_path(path)
    if local is not None:
        return nullcontext(local)
    from pyarrow import fs as pafs

    for prefix in ("s3a://", "s3n://"):
        if path.startswith(prefix):
            path = "s3://" + path[len(prefix):]
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _footer_key(path: str) -> str:
    """A string that is equal for two files exactly when their schemas are equal."""
    import pyarrow.parquet as pq

    try:
        with opened(path) as file:
            schema = pq.read_schema(file)
        return ";".join(f"{fld.name}:{fld.type}" for fld in schema)
    except Exception:
        # pyarrow cannot open this file system; Spark fingerprints it instead.
        return UNREAD + path


def _fingerprint_batches(batches):
    import pyarrow as pa

    for batch in batches:
        paths = batch.column(0).to_pylist()
        keys = [_footer_key(p) for p in paths]
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(keys, pa.string())], names=["path", "schema_key"]
        )


def fingerprint_files(paths: DataFrame) -> DataFrame:
    """``(path, schema_key)`` for every path, with footers read on the executors."""
    return paths.select("path").mapInArrow(_fingerprint_batches, FINGERPRINT_SCHEMA)


def _schema_text(spark: SparkSession, path: str) -> str | None:
    """The file's schema as Spark reads it; None if its footer can't be read, as when an upload was cut off."""
    try:
        return spark.read.parquet(literal_path(path)).schema.json()
    except Exception as e:
        if "CANNOT_READ_FILE_FOOTER" in str(e):
            return None
        raise


def group_by_schema(spark: SparkSession, paths: list[str], damaged: list[str] | None = None) -> list[list[str]]:
    """Split paths into groups of files sharing one schema, in first-seen order.

    A file without a readable footer is added to ``damaged`` and left out, or raises an error if that isn't given.
    """
    if not paths:
        return []
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    slices = max(1, min(len(paths) // 64 + 1, spark.sparkContext.defaultParallelism))
    rows = fingerprint_files(df.repartition(slices)).collect()
    key_of = {r["path"]: r["schema_key"] for r in rows}
    unread = [p for p, k in key_of.items() if k.startswith(UNREAD)]
    if unread:
        # Files that pyarrow cannot open, for their state or their file system: Spark reads their
        # footers (driver-side, a few at a time), so they still group by schema.
        with ThreadPoolExecutor(max_workers=8) as pool:
            schemas = dict(zip(unread, pool.map(lambda p: _schema_text(spark, p), unread)))
        cut_off = [p for p in paths if p in schemas and schemas[p] is None]
        if cut_off:
            if damaged is None:
                raise ValueError(f"not a whole Parquet file: {', '.join(cut_off)}")
            damaged.extend(cut_off)
            paths = [p for p in paths if p not in set(cut_off)]
        key_of.update(schemas)
    groups: "OrderedDict[str, list[str]]" = OrderedDict()
    for p in paths:
        groups.setdefault(key_of[p], []).append(p)
    return list(groups.values())


def literal_path(path: str) -> str:
    """The path with pattern characters escaped, for Spark's readers take paths as patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_group(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files that share one schema, with their lineage columns."""
    df = spark.read.option("mergeSchema", "false").parquet(*map(literal_path, paths))
    uri = F.col("_metadata.file_path")
    # The hidden column holds a URI; decoded, it is the path as listed. A plus sign stands for itself. Most paths have
    # nothing to decode, and every row has a path.
    decoded = F.when(F.contains(uri, F.lit("%")), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    return df.select(
        "*",
        decoded.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("source_file_modified_at"),
    )


def read_landing_groups(spark: SparkSession, paths: list[str], fleet: Fleet, damaged: list[str] | None = None):
    """Rows of the given landing files in the fleet's fixed schema, plus rescue and lineage.

    Returns ``(rows, groups)`` where ``groups`` lists ``(paths, file schema)`` per
    schema group; ``rows`` is None when no file is left. ``damaged`` is as in :func:`group_by_schema`.
    """
    out = None
    groups = []
    for group in group_by_schema(spark, paths, damaged):
        raw = read_group(spark, group)
        file_schema = T.StructType([f for f in raw.schema.fields if f.name not in LINEAGE])
        groups.append((group, file_schema))
        conformed = conform_to_target(raw, fleet.target_schema, passthrough=LINEAGE)
        out = conformed if out is None else out.unionByName(conformed)
    return out, groups


def read_landing_paths(spark: SparkSession, paths: list[str], fleet: Fleet) -> DataFrame | None:
    """Rows of the given landing files in the fleet's fixed schema; None when ``paths`` is empty."""
    return read_landing_groups(spark, paths, fleet)[0]


def read_landing_folder(spark: SparkSession, folder: str, fleet: Fleet, glob: str = "*.parquet") -> DataFrame:
    """Batch-read a whole drifted landing folder into the fleet's fixed schema.

    No file is skipped and no value is lost: misfits land in the rescue column.
    """
    paths = [r["path"] for r in list_files(spark, folder, glob).select("path").collect()]
    df = read_landing_paths(spark, sorted(paths), fleet)
    if df is None:
        return empty_landing(spark, fleet)
    return df


def empty_landing(spark: SparkSession, fleet: Fleet) -> DataFrame:
    from tripflow.config import RESCUE_COLUMN

    schema = T.StructType(
        list(fleet.target_schema.fields)
        + [
            T.StructField(RESCUE_COLUMN, T.StringType(), True),
            T.StructField("source_file", T.StringType(), True),
            T.StructField("source_file_modified_at", T.TimestampType(), True),
        ]
    )
    return spark.createDataFrame([], schema)


def base_name(path_col) -> F.Column:
    """The last path segment of a file path or URI.

    Cut at the last slash: every row has a path, and a pattern would be tried at each of its characters.
    """
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.substring_index(c, "/", -1)
