"""Robust linear regression from sums: each pass over the rows sends the driver one row of sums per group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicted(group: str, inputs: list[str], fits: dict[str, np.ndarray]) -> Column:
    """Intercept plus weighted inputs of the row's group; NULL for a group without a fit."""
    value = F.lit(None).cast("double")
    for name, weights in fits.items():
        terms = [F.lit(float(w)) * F.col(c) for w, c in zip(weights[1:], inputs)]
        value = F.when(F.col(group) == name, sum(terms, F.lit(float(weights[0])))).otherwise(value)
    return value


def _sums(rows: DataFrame, group: str, target: str, inputs: list[str], fits: dict[str, np.ndarray]) -> dict[str, tuple]:
    """Per group at the given weights: loss, gradient, and the two matrices that steps are solved from."""
    off = rows.withColumn("__off", F.col(target) - predicted(group, inputs, fits))
    size = F.abs("__off")
    off = off.withColumns({"__weight": 1 / F.greatest(size, F.lit(1.0)), "__near": (size <= 1).cast("double")})
    x = [F.lit(1.0), *map(F.col, inputs)]
    n = len(x)
    products = [x[i] * x[j] for i in range(n) for j in range(n)]
    found = off.groupBy(group).agg(
        F.sum(F.when(size <= 1, size * size / 2).otherwise(size - 0.5)).alias("loss"),
        F.array(*[F.sum(F.col("__weight") * F.col("__off") * v) for v in x]).alias("slope"),
        F.array(*[F.sum(F.col("__near") * v) for v in products]).alias("near"),
        F.array(*[F.sum(F.col("__weight") * v) for v in products]).alias("all"),
    )
    return {r[group]: (r["loss"], np.array(r["slope"]), np.reshape(r["near"], (n, n)), np.reshape(r["all"], (n, n))) for r in found.collect()}


def huber_fits(rows: DataFrame, group: str, groups: list[str], target: str, inputs: list[str], precision: float = 1e-7, passes: int = 200) -> dict[str, np.ndarray]:
    """Intercept and weights of each group that minimise its Huber loss, quadratic up to 1 and linear beyond.

    Rows far off the line thus pull on it no harder than near ones. Reweighted least-squares steps never make the
    loss larger, and Newton steps end the search in a few passes; each step is a mix of both, nearer to
    Newton's after each success. All groups share the passes. Groups without rows are left out. The columns
    may hold no NULL or NaN.
    """
    tried = {name: np.zeros(len(inputs) + 1) for name in groups}
    safety = dict.fromkeys(groups, 1.0)  # 1 is the reweighted step, 0 would be Newton's
    best: dict[str, tuple] = {}  # loss and weights, and the sums that steps from them need
    done: dict[str, np.ndarray] = {}
    for _ in range(passes):
        sums = _sums(rows.where(F.col(group).isin(list(tried))), group, target, inputs, tried)
        following = {}
        for name, (loss, *matrices) in sums.items():
            if name not in best or loss <= best[name][0] * (1 + 1e-12) + 1e-12:
                best[name] = loss, tried[name], matrices
                safety[name] /= 10
            else:
                safety[name] = min(1.0, safety[name] * 100)
            _, weights, (slope, near, everything) = best[name]
            step = np.linalg.lstsq(near + safety[name] * (everything - near), slope, rcond=None)[0]
            if np.abs(step).max() < precision:
                done[name] = weights
            else:
                following[name] = weights + step
        if not following:
            return done
        tried = following
    raise ArithmeticError(f"no fit within {passes} passes for {sorted(tried)}")
