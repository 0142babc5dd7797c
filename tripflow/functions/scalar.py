"""Column expressions shared by the layers and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import RESCUE_COLUMN, TYPE_NAMES, VENDOR_NAMES


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start, end) -> Column:
    """Whole minutes from start to end: seconds divided by 60, truncated toward zero.

    NULL when either side is NULL. This is not ``date_diff``, which counts days.
    """
    return F.timestamp_diff("MINUTE", col_of(start), col_of(end))


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, day of month and hour (0-23) of a timestamp, in the session time zone."""
    c = col_of(ts)
    return {
        "trip_year": F.year(c),
        "trip_month": F.month(c),
        "trip_day": F.dayofmonth(c),
        "trip_hour": F.hour(c),
    }


def decode(code, labels: dict) -> Column:
    """Map codes to labels with a CASE expression; unknown or NULL codes give NULL."""
    c = col_of(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    return expr


def decode_type(type_id) -> Column:
    return decode(type_id, TYPE_NAMES)


def decode_vendor(vendor_id) -> Column:
    return decode(vendor_id, VENDOR_NAMES)


def rescued_text(column: str, rescue_column: str = RESCUE_COLUMN) -> Column:
    """The value kept under ``column`` in the rescue JSON, as text; NULL if absent.

    Keys are case-sensitive and bad JSON gives NULL.
    """
    return F.get_json_object(F.col(rescue_column), f"$.{column}")


def whole_int(text: Column) -> Column:
    """Text to INT when it holds a whole number that fits, else NULL.

    '1' and '1.0' give 1; '1.5', 'abc' and out-of-range values give NULL.
    Safe under ANSI mode because every step is a try_cast.
    """
    # Written without needless digits, only whole numbers have no point. The text, which may have to be found in
    # JSON, is mentioned once, so it is computed once; a lambda would do that, too, but isn't compiled with its query.
    number = F.call_function("format_number", text.try_cast(T.DecimalType(38, 9)), F.lit("0.#########"))
    return number.try_cast(T.IntegerType())


def recover_int(column: str, typed: Column | None = None, rescue_column: str = RESCUE_COLUMN) -> Column:
    """Typed value, else the rescued value as a whole INT."""
    typed = F.col(column) if typed is None else typed
    return F.coalesce(typed.cast(T.IntegerType()), whole_int(rescued_text(column, rescue_column)))


def recover_double(column: str, typed: Column | None = None, rescue_column: str = RESCUE_COLUMN) -> Column:
    """Typed value as DOUBLE, else the rescued value as DOUBLE."""
    typed = F.col(column) if typed is None else typed
    return F.coalesce(
        typed.cast(T.DoubleType()), rescued_text(column, rescue_column).try_cast(T.DoubleType())
    )


def round2(c) -> Column:
    """Round to two decimals, half away from zero; the result stays DOUBLE."""
    return F.round(col_of(c), 2)


def null_indicator(c) -> Column:
    """1 when the value is NULL, otherwise NULL; ``count`` of it counts NULLs."""
    return F.when(col_of(c).isNull(), F.lit(1))


def pickup_window(ts, year: int, first_month: int, last_month: int) -> Column:
    """Pickup inside [first day of first_month, first day after last_month) of ``year``.

    Equivalent to year == y and month between the bounds, but stated on the raw
    timestamp so Parquet row groups can be skipped by their statistics.
    """
    start = F.make_timestamp(F.lit(year), F.lit(first_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end_year, end_month = (year + 1, 1) if last_month == 12 else (year, last_month + 1)
    end = F.make_timestamp(F.lit(end_year), F.lit(end_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    c = col_of(ts)
    return (c >= start) & (c < end)
