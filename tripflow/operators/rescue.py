"""Project one schema group of landed rows onto a fixed target schema.

Landing files disagree on types and columns (a drifted January file stores
VendorID as BIGINT and passenger_count as DOUBLE, a June file adds a column,
another spells airport_fee in lower case). Spark's Parquet reader cannot read
such a folder in one scan, so the readers split it into groups of files that
share a schema and call :func:`conform_to_target` on each group; the groups
are then unioned by name. The plan grows with the number of distinct schemas,
never with the number of files.

Rules, for each file column matched to a target column by name ignoring case:

* equal type, or a lossless widening (INT to BIGINT or DOUBLE, FLOAT to DOUBLE,
  TIMESTAMP_NTZ to TIMESTAMP): the value is cast and kept;
* any other type: the target column is NULL and the value is kept in the
  rescue column under the target's name;
* a file column outside the target is kept in the rescue column under its
  own name; a target column missing from the file is a typed NULL.

The rescue column is a JSON object of exactly the rescued non-NULL values, or
NULL when nothing was rescued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripflow.config import RESCUE_COLUMN

# Widenings that never lose a value: (file type, target type).
_LOSSLESS = {
    (T.ByteType, T.ShortType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.ByteType, T.DoubleType),
    (T.ShortType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.FloatType, T.DoubleType),
    (T.TimestampNTZType, T.TimestampType),
}


# Timestamps are rescued with all six fraction digits.
_JSON_OPTIONS = (
    "map('ignoreNullFields', 'true', 'timestampFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\", "
    "'timestampNTZFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\")"
)


def keeps_value(file_type: T.DataType, target_type: T.DataType) -> bool:
    """True when a file column of ``file_type`` can fill a ``target_type`` column."""
    if file_type == target_type:
        return True
    return (type(file_type), type(target_type)) in _LOSSLESS


def match_columns(file_schema: T.StructType, target: T.StructType, passthrough=()):
    """Pair target fields with file fields by case-insensitive name.

    Returns ``(pairs, extras)`` where ``pairs`` lists ``(target_field, file_field or None)``
    in target order and ``extras`` lists the file fields outside the target. An
    exact-case match wins over a case-insensitive one.
    """
    skip = {p.lower() for p in passthrough}
    file_fields = [f for f in file_schema.fields if f.name.lower() not in skip]
    by_lower: dict[str, list[T.StructField]] = {}
    for f in file_fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    used = set()
    pairs = []
    for t in target.fields:
        cands = by_lower.get(t.name.lower(), [])
        match = next((c for c in cands if c.name == t.name), cands[0] if cands else None)
        if match is not None:
            used.add(match.name)
        pairs.append((t, match))
    extras = [f for f in file_fields if f.name not in used]
    return pairs, extras


def ident(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform_expressions(
    file_schema: T.StructType,
    target: T.StructType,
    passthrough: tuple[str, ...] = (),
    rescue_column: str = RESCUE_COLUMN,
) -> list[str]:
    """SQL expressions projecting a file schema onto ``target`` plus the rescue column.

    Stated as SQL text so a whole projection is one call into the JVM, however
    many columns the schema has.
    """
    pairs, extras = match_columns(file_schema, target, passthrough)
    out: list[str] = []
    rescued: list[tuple[str, str]] = []
    for t, f in pairs:
        dtype = t.dataType.simpleString()
        if f is None:
            out.append(f"CAST(NULL AS {dtype}) AS {ident(t.name)}")
        elif keeps_value(f.dataType, t.dataType):
            src = ident(f.name) if f.dataType == t.dataType else f"CAST({ident(f.name)} AS {dtype})"
            out.append(f"{src} AS {ident(t.name)}")
        else:
            out.append(f"CAST(NULL AS {dtype}) AS {ident(t.name)}")
            rescued.append((t.name, f.name))
    rescued += [(f.name, f.name) for f in extras]
    if rescued:
        fields = ", ".join(f"{_literal(key)}, {ident(src)}" for key, src in rescued)
        js = f"to_json(named_struct({fields}), {_JSON_OPTIONS})"
        out.append(f"nullif({js}, '{{}}') AS {ident(rescue_column)}")
    else:
        out.append(f"CAST(NULL AS STRING) AS {ident(rescue_column)}")
    names = {c.lower() for c in file_schema.fieldNames()}
    out.extend(ident(p) for p in passthrough if p.lower() in names)
    return out


def conform_to_target(
    df: DataFrame,
    target: T.StructType,
    passthrough: tuple[str, ...] = (),
    rescue_column: str = RESCUE_COLUMN,
) -> DataFrame:
    """Project ``df`` (one schema group) onto ``target`` plus ``rescue_column``.

    Columns named in ``passthrough`` (lineage, for example) are carried unchanged
    after the rescue column and are never rescued.
    """
    return df.selectExpr(*conform_expressions(df.schema, target, passthrough, rescue_column))


def drift_issues(file_schema: T.StructType, target: T.StructType, passthrough=()):
    """How a file schema disagrees with the target.

    Yields ``(column_name, issue, file_type, target_type)`` with issue ``type``
    (the types differ, even when the value is widened and kept), ``case`` (only the spelling's case
    differs), ``extra`` (file column outside the target) or ``missing`` (target
    column absent from the file). Types are Spark SQL names.
    """
    pairs, extras = match_columns(file_schema, target, passthrough)
    for t, f in pairs:
        if f is None:
            yield t.name, "missing", None, t.dataType.simpleString()
        elif f.dataType != t.dataType:
            yield t.name, "type", f.dataType.simpleString(), t.dataType.simpleString()
        elif f.name != t.name:
            yield t.name, "case", f.dataType.simpleString(), t.dataType.simpleString()
    for f in extras:
        yield f.name, "extra", f.dataType.simpleString(), None
