"""Generic column profiles.

These work on any DataFrame with the named columns, so the same profile can
run over a landing folder, a bronze table or a single file. Each profile is
one aggregation (optionally grouped) whose few result rows are unpivoted with
``inline``; no operator collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _c(name) -> Column:
    return F.col(f"`{name}`") if isinstance(name, str) else name


def profile_numeric(df: DataFrame, columns, by=()) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, per ``by`` group.

    One row per (group, column_name); values are read as DOUBLE. Statistics are
    NULL when a column has no value, stddev also with a single value.
    """
    by = list(by)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = _c(c).cast(T.DoubleType())
        aggs += [
            F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"),
        ]
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"),
        ))
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return agg.select(*by, F.inline(F.array(*structs)))


def profile_time_range(df: DataFrame, pickup: str, dropoff: str, by=()) -> DataFrame:
    """Rows, earliest and latest pickup and dropoff, and their NULL counts, per ``by`` group."""
    by = list(by)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min(_c(pickup)).alias("min_pickup"),
        F.max(_c(pickup)).alias("max_pickup"),
        F.min(_c(dropoff)).alias("min_dropoff"),
        F.max(_c(dropoff)).alias("max_dropoff"),
        F.count(F.when(_c(pickup).isNull(), 1)).alias("pickup_nulls"),
        F.count(F.when(_c(dropoff).isNull(), 1)).alias("dropoff_nulls"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def profile_nulls(df: DataFrame, columns, by=()) -> DataFrame:
    """Rows and NULL count of each column, per ``by`` group: one row per (group, column_name)."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(_c(c).isNull(), 1)).alias(f"_z{i}") for i, c in enumerate(columns)
    ]
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_z{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return agg.select(*by, F.inline(F.array(*structs)))


def profile_percentiles(df: DataFrame, by, columns, ps, exact: bool = False, accuracy: int = 20000) -> DataFrame:
    """p-quantiles of each column per ``by`` group, as ``<column>_p<digits>`` columns.

    Approximate (one array-valued sketch per column) unless ``exact``, which
    uses the distributed nearest-rank operator.
    """
    by = list(by)

    def label(p):
        return "p" + f"{p:.3f}".split(".")[1].rstrip("0").ljust(2, "0")

    if not exact:
        sketches = [F.percentile_approx(_c(c), list(ps), accuracy).alias(f"_q{i}") for i, c in enumerate(columns)]
        agg = df.groupBy(*by).agg(*sketches)
        return agg.select(*by, *[
            F.col(f"_q{i}")[j].alias(f"{c}_{label(p)}") for i, c in enumerate(columns) for j, p in enumerate(ps)
        ])
    from tripflow.operators.quantiles import exact_quantiles

    out = None
    for c in columns:
        part = exact_quantiles(df, by, c, list(ps), [f"{c}_{label(p)}" for p in ps])
        out = part if out is None else out.join(part, on=by, how="full")
    return out
