"""Quality scores from document statistics: a Gaussian kernel by random Fourier features, ridge, isotonic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words
from tripflow.llm.components import kept
from tripflow.llm.labelled import training_rows

_MARKS = [np.isin(np.arange(256), list(signs)) for signs in (b"#*$%&|<>", b"!?", b".,;:'\"()-", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n")]
_OTHER = np.arange(256) >= 128
STATISTICS = len(_MARKS) + 7


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: length, shares of kinds of characters, word lengths and repetition."""
    found = np.zeros((len(column), STATISTICS))
    for first, data, offsets in words.blocks(column):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        start, end, owner = words.spans(data, offsets)
        word = words.hashes(data, start, end)
        total = np.maximum(np.bincount(owner, minlength=n), 1)
        again = np.zeros(len(word), bool)
        order = np.lexsort((word, owner))
        again[order[1:]] = (word[order[1:]] == word[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        next_to = np.zeros(len(word), bool)
        next_to[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
        length = end - start
        mean = np.bincount(owner, length, n) / total
        found[first : first + n] = np.column_stack(
            [words.counts(mark[data], offsets) / size for mark in (*_MARKS, _OTHER)]
            + [np.log1p(total), mean, np.sqrt(np.maximum(np.bincount(owner, length**2, n) / total - mean**2, 0))]
            + [np.bincount(owner, again, n) / total, np.bincount(owner, next_to, n) / total, np.bincount(owner, length == 1, n) / total]
        )
    return found


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing curve from score to share of label 1, by pooling adjacent violators."""
    pools: list[list[float]] = []  # sum of labels, count, sum of scores
    for score, label in sorted(zip(scores.tolist(), labels.tolist())):
        pools.append([label, 1, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    found = np.array(pools).reshape(-1, 3)
    return found[:, 2] / found[:, 1], (found[:, 0] + 0.5) / (found[:, 1] + 1)


class Model:
    """Scales, random frequencies, ridge weights and the calibration curve."""

    def __init__(self, mean, spread, features: int, width: float):
        rng = np.random.default_rng(5)
        self.mean, self.spread = mean, spread
        self.frequencies = rng.normal(0, 1 / width, (STATISTICS, features))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.knots = (np.zeros(1), np.full(1, 0.5))

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approach a Gaussian kernel of the scaled statistics, and a one."""
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.frequencies + self.phases)
        return np.column_stack((waves, np.ones(len(rows))))

    def score(self, column: pa.Array) -> np.ndarray:
        """The calibrated score, from 0 to 1. Within a flat part of the curve, the ridge score still orders texts a little."""
        raw = self.features(statistics(column)) @ self.weights
        return np.clip(0.998 * np.interp(raw, *self.knots) + 0.002 * np.clip(raw, 0, 1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000, features: int = 256, width: float = 4.0, ridge: float = 1e-2) -> Model:
    """Learn from about `most` labelled documents: three folds for the weights, the fourth for the curve.

    Each partition adds up its part of the normal equations; the driver gets these sums and the fourth
    fold's scores. Without labelled documents every score is one half.
    """

    def measure(batches):
        for batch in batches:
            rows = statistics(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1), batch.column(2)], ["rows", "label", "fold"])

    measured = kept(
        training_rows(docs, labels, "quality", most).select("text", "label", "fold").mapInArrow(measure, "rows array<double>, label int, fold long").repartition(8)
    )
    columns = [F.col("rows")[k] for k in range(STATISTICS)]
    moments = measured.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if moments[0] is None:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), features, width)
    model = Model(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]) + 1e-6, features, width)

    def add_up(batches):
        left, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for batch in batches:
            z = model.features(np.array(batch.column(0).to_pylist()).reshape(-1, STATISTICS))
            left += z.T @ z
            right += z.T @ np.asarray(batch.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([left.ravel().tolist()]), pa.array([right.tolist()])], ["left", "right"])

    sums = measured.where("fold < 4").select("rows", "label").mapInArrow(add_up, "left array<double>, right array<double>").collect()
    left = sum(np.array(r["left"]) for r in sums).reshape(features + 1, -1)
    model.weights = np.linalg.solve(left + ridge * np.eye(features + 1), sum(np.array(r["right"]) for r in sums))
    if held := measured.where("fold = 4").select("rows", "label").collect():
        raw = model.features(np.array([r["rows"] for r in held])) @ model.weights
        model.knots = isotonic(raw, np.array([r["label"] for r in held]))
    return model


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with quality (0 to 1), which replaces a column of that name; a NULL text is an empty one."""
    docs = docs.drop("quality")
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(at)))], [*batch.schema.names, "quality"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("quality", T.DoubleType())]))
