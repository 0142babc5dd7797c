"""Best-fit packing of tokenised documents into training sequences by exact complements.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as a sequence has tokens. So the plan is made from a small histogram, for any number of
documents, and Spark then gives every piece its place by length and rank.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import kept
from tripflow.llm.tokens import Encoder

Pattern = tuple[tuple[int, ...], int]


def pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces.

    A document is its token ids and then the id `end`; a NULL or empty text is that id alone. Only
    documents longer than `capacity` are cut: what doesn't fill a piece comes first.
    """

    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                found += [(row, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, *rest = np.array(found, np.int64).reshape(-1, 5).T
            rest[0] = rest[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, rest)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def _pair_sums(there: np.ndarray) -> np.ndarray:
    """Whether two of the lengths add up to each sum."""
    n = 2 * len(there)
    return np.fft.irfft(np.fft.rfft(there, n) ** 2, n)[: len(there)] > 0.5


def _complements(left: np.ndarray, gap: int):
    """Sets of one, two or three available lengths that fill a gap exactly, longest first."""
    if gap == 0:
        yield ()
        return
    there = (left > 0).astype(float)
    if there[gap]:
        yield (gap,)
    below = np.arange(gap)
    for x in np.flatnonzero((there[:gap] * there[gap - below]) > 0)[::-1]:
        if x >= gap - x > 0:
            yield (int(x), int(gap - x))
    pairs = _pair_sums(there)
    for x in np.flatnonzero((there[:gap] > 0) & pairs[gap - below])[::-1]:
        rest = gap - x
        for y in np.flatnonzero((there[:rest] * there[rest - np.arange(rest)]) > 0)[::-1]:
            if x >= y >= rest - y > 0:
                yield (int(x), int(y), int(rest - y))
                break


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Which lengths go together, and how often, so that few sequences hold all pieces.

    From the longest length down, exact fills are taken as often as both sides last. What has
    no exact complement is then packed best fit, longest first.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns: list[Pattern] = []
    for length in range(capacity, 0, -1):
        for _ in range(capacity):
            if not left[length]:
                break
            for rest in _complements(left, capacity - length):
                need = Counter((length, *rest))
                if times := min(left[x] // n for x, n in need.items()):
                    break
            else:
                break
            patterns.append(((length, *rest), int(times)))
            for x, n in need.items():
                left[x] -= n * times
    gaps: list[list[Pattern]] = [[] for _ in range(capacity + 1)]  # unfinished sequences by the room left
    for length in range(capacity, 0, -1):
        while left[length]:
            room = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if room is None:
                fit = min(capacity // length, int(left[length]))
                lengths, times = (length,) * fit, int(left[length]) // fit
                room, used = capacity, fit * times
            else:
                lengths, there = gaps[room].pop()
                times = used = min(there, int(left[length]))
                if there > times:
                    gaps[room].append((lengths, there - times))
                lengths, fit = (*lengths, length), 1
            gaps[room - fit * length].append((lengths, times))
            left[length] -= used
    return patterns + [pattern for group in gaps for pattern in group]


def slots(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length and first rank in one number, first rank, first sequence, offset), in that order.

    The pieces of one length are numbered from 0; a row holds for the ranks up to the next row's.
    """
    used: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + used[length], used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of all documents, each with its sequence_id and its offset there.

    Repeated rows are packed as often as they come; a NULL doc_id stays NULL. An empty table gives
    an empty result.
    """
    rows = kept(pieces(docs, vocabulary, capacity, end)).withColumn("part", F.spark_partition_id())
    counted = kept(rows.groupBy("length", "part").count())
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = slots(plan(totals, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "part"])

    def place(batches):
        for batch in batches:
            *columns, length, rank = batch.columns
            length, rank = np.asarray(length), np.asarray(rank)
            slot = table[np.searchsorted(table[:, 0], (length << 44) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(length), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                ["doc_id", "piece", "start", "ids_crc32", "length", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        ranked.select("doc_id", "piece", "start", "ids_crc32", "length", (F.col("before") + F.col("rank")).cast("long").alias("rank"))
        .mapInArrow(place, f"doc_id {kind}, piece int, start long, ids_crc32 long, length long, sequence_id long, offset long")
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
