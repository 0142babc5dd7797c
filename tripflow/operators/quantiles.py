"""Exact nearest-rank quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every value of a group in memory, which
fails when one group (a fleet) holds billions of rows. This operator finds the
exact nearest-rank p-quantile -- the smallest value v with at least
``ceil(p * n)`` values <= v -- with shuffles whose size is bounded by the
number of *distinct* values, split into range buckets:

1. ``hist``: count rows per (group, value). Map-side combining collapses hot
   values, so a value held by a third of all rows is one row per task.
2. Bucket bounds per group from an approximate quantile sketch over the
   distinct values (``percentile_approx``, bounded memory).
3. Row mass per (group, bucket) -- a tiny table -- and a running total over
   the buckets of each group give the rank range every bucket covers.
4. For each p, the one bucket holding rank ``ceil(p * n)``; only the distinct
   values of that bucket are ordered to find the exact value.

The histogram feeds three branches of the plan, and Spark does not reliably
reuse its shuffle across them, so it is checkpointed to the shared checkpoint
folder: the input is scanned once, and the lineage behind the small histogram
is cut, so a lost executor never recomputes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import shared_dir


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    ps: list[float],
    names: list[str],
    buckets: int = 256,
    materialize: bool = True,
) -> DataFrame:
    """One row per group with column ``names[i]`` holding the exact ``ps[i]``-quantile.

    NULL values are ignored. Groups with no value produce no row.
    """
    if len(ps) != len(names):
        raise ValueError("one output name per quantile")
    g = list(group_cols)
    vals = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    hist = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    if materialize:
        shared_dir(df.sparkSession)
        hist = hist.checkpoint(eager=True)

    fractions = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*g).agg(F.percentile_approx("_v", fractions, 10 * buckets).alias("_bounds"))
    hb = hist.join(bounds, on=g, how="inner").select(
        *g, "_v", "_c", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))).alias("_bucket")
    )

    mass = hb.groupBy(*g, "_bucket").agg(F.sum("_c").alias("_bc"))
    per_group = Window.partitionBy(*g)
    ordered = per_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    mass = mass.select(
        *g,
        "_bucket",
        "_bc",
        F.coalesce(F.sum("_bc").over(ordered), F.lit(0)).alias("_before"),
        F.sum("_bc").over(per_group).alias("_n"),
    )
    targets = mass.select(
        *g,
        "_bucket",
        "_bc",
        "_before",
        F.posexplode(F.array(*[F.lit(float(p)) for p in ps])).alias("_pi", "_p"),
        "_n",
    ).select(
        *g, "_bucket", "_bc", "_before", "_pi",
        F.greatest(F.ceil(F.col("_p") * F.col("_n")), F.lit(1)).alias("_k"),
    ).where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_bc")))

    cand = hb.join(targets.select(*g, "_bucket", "_pi", "_k", "_before"), on=[*g, "_bucket"], how="inner")
    running = Window.partitionBy(*g, "_pi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.select(*g, "_pi", "_v", "_k", (F.col("_before") + F.sum("_c").over(running)).alias("_cum"))
    picked = cand.where(F.col("_cum") >= F.col("_k")).groupBy(*g, "_pi").agg(F.min("_v").alias("_q"))
    return picked.groupBy(*g).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
