"""Benchmark passages in documents by greedy string tiling, which also finds reordered parts."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import words
from tripflow.llm.components import kept

SLOT_BITS, SEEN_BITS = 18, 24


def seeds(texts: DataFrame, key: str, size: int, seen: np.ndarray | None = None) -> DataFrame:
    """key, n_words, place and seed: the hash of every `size` consecutive words, or of those in `seen`.

    Words are runs of letters and digits, A-Z counting as a-z, and single Chinese or Japanese characters.
    """

    def run(batches):
        for batch in batches:
            for first, data, offsets in words.blocks(batch.column(1)):
                data = words.without_marks(words.LOWER[data])
                start, end, owner = words.finer(data, *words.spans(data, offsets, words.PUNCTUATION))
                seed, place = words.windows(words.hashes(data, start, end), owner, size)
                if seen is not None:
                    top = seed >> np.uint64(64 - SEEN_BITS)
                    hit = (seen[top >> np.uint64(SEEN_BITS - SLOT_BITS)] >> (top & np.uint64(63))) & np.uint64(1) > 0
                    seed, place = seed[hit], place[hit]
                begins = np.searchsorted(owner, np.arange(len(offsets)))
                text = owner[place]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + first)),
                        pa.array(np.diff(begins)[text]),
                        pa.array(place - begins[text]),
                        pa.array(seed.view(np.int64)),
                    ],
                    [key, "n_words", "place", "seed"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, n_words long, place long, seed long")


def _seen(found: DataFrame) -> np.ndarray:
    """2^24 bits, set where a seed's leading bits occur: 2 MB however large the benchmark is."""
    slot = F.shiftrightunsigned("seed", 64 - SLOT_BITS).alias("slot")
    bit = f"cast(shiftrightunsigned(seed, {64 - SEEN_BITS}) & 63 as int)"
    rows = found.groupBy(slot).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits")).collect()
    table = np.zeros(1 << SLOT_BITS, np.int64)
    for row in rows:
        table[row["slot"]] = row["bits"]
    return table.view(np.uint64)


def tiles(places: np.ndarray, items: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(place, item place, words) of the longest common runs, none overlapping another on either side.

    `places` and `items` are where `size` words of the document and of the item are alike. The
    longest run is marked first; what it leaves of another run counts if it still has `size` words.
    """
    order = np.lexsort((places, places - items))
    places, items = places[order], items[order]
    new = np.flatnonzero((np.diff(places - items) != 0) | (np.diff(places) != 1)) + 1
    runs = [(-(b - a + size - 1), int(places[a]), int(items[a])) for a, b in zip([0, *new], [*new, len(places)])]
    heapq.heapify(runs)
    marked: list[tuple[int, int, int]] = []
    used, covered = set(), set()
    while runs:
        length, p, q = heapq.heappop(runs)
        free = [k for k in range(-length) if p + k not in used and q + k not in covered]
        if len(free) == -length:
            marked.append((p, q, -length))
            used.update(range(p, p - length))
            covered.update(range(q, q - length))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= size:
                heapq.heappush(runs, (-len(part), p + int(part[0]), q + int(part[0])))
    return marked


def _rare_enough(found: DataFrame, known: DataFrame, size: int, least: float) -> DataFrame:
    """item_id and seed of the seeds that tell which documents to compare with an item.

    Its commonest seeds are left out, one fewer than any match must have. So no match is lost, and a stock
    phrase that many items and documents share links none of them by itself.
    """
    often = found.groupBy("seed").agg(F.count("*").alias("often"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("often"), "seed"))
    ranked = known.select("item_id", "n_words", "seed").distinct().join(often, "seed").withColumn("rank", rank)
    return ranked.where(F.col("rank") >= F.ceil(F.lit(least) * F.col("n_words") / size)).select("item_id", "seed")


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8, shortest: int = 3) -> DataFrame:
    """doc_id, item_id, coverage, n_tiles: benchmark items of which a document holds `least` or more.

    Coverage is the share of an item's words in tiles of `size` or more words, in any order. Items of fewer words must
    stand in the document whole. Those under `shortest` words, or NULL, are never found: they are phrases of
    any text. Rows with one doc_id, NULL included, count as one document, and rows with one item_id as one item.
    Very long texts are compared whole. Other columns are left out, and an empty table gives an empty one.
    """
    result = _held(docs, benchmark, size, least)
    for length in range(shortest, size):
        whole = kept(seeds(benchmark, "item_id", length).where(F.col("n_words") == length))
        if not whole.isEmpty():
            found = seeds(docs, "doc_id", length, _seen(whole)).join(whole.select("item_id", "seed"), "seed")
            result = result.union(found.select("doc_id", "item_id").distinct().select("*", F.lit(1.0), F.lit(1).cast("long")))
    return result


def _held(docs: DataFrame, benchmark: DataFrame, size: int, least: float) -> DataFrame:
    known = kept(seeds(benchmark, "item_id", size))
    found = kept(seeds(docs, "doc_id", size, _seen(known)).select("doc_id", "place", "seed").distinct())
    candidates = found.select(F.col("doc_id").alias("doc"), "seed").join(_rare_enough(found, known, size, least), "seed").select("doc", "item_id").distinct()
    known = known.select("item_id", "n_words", F.col("place").alias("item_place"), "seed")
    pairs = (
        found.join(candidates, F.col("doc_id").eqNullSafe(F.col("doc")))
        .join(known, ["item_id", "seed"])
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_list("place").alias("places"), F.collect_list("item_place").alias("items"))
        .where(F.size(F.array_distinct("items")) * size >= least * F.col("n_words"))
    )

    def run(frames):
        for frame in frames:
            marked = [tiles(np.asarray(p), np.asarray(q), size) for p, q in zip(frame["places"], frame["items"])]
            covered = np.array([sum(t[2] for t in each) for each in marked], float)
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], "item_id": frame["item_id"], "coverage": covered / frame["n_words"], "n_tiles": list(map(len, marked))}
            )

    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    return pairs.mapInPandas(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, n_tiles long").where(
        F.col("coverage") >= least
    )
