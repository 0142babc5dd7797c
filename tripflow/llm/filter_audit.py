"""How five document filters interact: what each removes in every order, and what only it removes.

A document's verdicts are five bits. Four follow from its own text; the fifth, whether a document with a
smaller id has the same text, comes from compressed tries of whole texts, one for each range of texts. The
reports of all orders then follow from how many documents have which bits.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import words

FILTERS = "ABCDE"
_SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) < 91)
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character


def text_verdicts(column: pa.Array) -> np.ndarray:
    """For each text, the bits of the filters it fails by itself: short (1), repetitive (2), loud (4), with signs (8)."""
    found = np.zeros(len(column), np.int8)
    for first, data, offsets in words.blocks(column):
        n = len(offsets) - 1
        start, end, owner = words.spans(data, offsets)
        n_words = np.bincount(owner, minlength=n)
        word = words.hashes(data, start, end)
        order = np.lexsort((word, owner))
        new = np.ones(len(word), bool)
        new[1:] = (np.diff(word[order]) != 0) | (np.diff(owner[order]) != 0)
        distinct = np.bincount(owner[order[new]], minlength=n)
        loud = 100 * words.counts(_CAPITALS[data], offsets) > 5 * words.counts(_STARTS[data], offsets)
        fails = (n_words < 50, 100 * distinct < 65 * n_words, loud, words.counts(_SIGNS[data], offsets) > 0)
        found[first : first + n] = sum(fail.astype(np.int8) << k for k, fail in enumerate(fails))
    return found


class Trie:
    """A compressed trie: edges hold runs of bytes, and the node where a text ends holds its smallest id."""

    __slots__ = ("edges", "least")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, Trie]] = {}
        self.least = None

    def insert(self, text: bytes, doc_id) -> Trie:
        """The node where the text ends."""
        node, at = self, 0
        while at < len(text):
            label, below = node.edges.get(text[at], (None, None))
            if label is None:
                below = Trie()
                node.edges[text[at]] = (text[at:], below)
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = _shared(label, text[at : at + len(label)])
                middle = Trie()
                middle.edges[label[shared]] = (label[shared:], below)
                node.edges[text[at]] = (label[:shared], middle)
                below, at = middle, at + shared
            node = below
        if node.least is None or (doc_id is not None and doc_id < node.least):
            node.least = doc_id
        return node


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def text_ranges(docs: DataFrame, parts: int, per_part: int = 16) -> list[bytes]:
    """Where to cut the sorted texts into `parts` ranges of about as many bytes.

    A cut is the shortest beginning that tells a text from the one before it, however long that is. The cuts come
    from about `per_part` random texts for each range, which only decide how even the ranges are.
    """
    share = min(1.0, parts * per_part / max(1, docs.count()))
    picked = docs.select(F.coalesce("text", F.lit("")).alias("text")).sample(share, seed=7).distinct()

    def cuts(batches):
        texts = sorted(text.encode() for batch in batches for text in batch.column(0).to_pylist())
        step, size, found = sum(map(len, texts)) / parts, 0, []
        for before, text in zip(texts, texts[1:]):
            size += len(before)
            if size >= step:
                found.append(text[: _shared(before, text) + 1])
                size = 0
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["cut"])

    return sorted(row["cut"] for row in picked.coalesce(1).mapInArrow(cuts, "cut binary").collect())


def verdicts(docs: DataFrame, part: str = "source") -> DataFrame:
    """doc_id, part and fails, the bits of the filters that the document fails; NULL texts are empty texts.

    Of equal texts in one batch only the one with the smallest id travels, for the others are known to be copies.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = text_ranges(docs, parts)
    names = ["doc_id", "part", "fails", "text", "range"]

    def judge(batches):
        for batch in batches:
            if not len(batch):
                continue
            ids, part, texts = batch.columns
            texts = pc.fill_null(texts, "")
            fails = text_verdicts(texts)
            coded = texts.dictionary_encode()
            which = coded.indices.to_numpy()
            known = np.asarray(pc.is_valid(ids))
            number = np.asarray(pc.fill_null(ids, np.iinfo(np.int64).max))
            least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(least, which, number)
            copy = known & (number > least[which])
            fails[copy] |= 16
            range_of = np.array([bisect_right(cuts, text.as_py().encode()) for text in coded.dictionary], np.int32)
            goes = pa.array(np.where(copy, np.arange(len(batch)) % (len(cuts) + 1), range_of[which]).astype(np.int32))
            kept = pc.if_else(pa.array(copy), pa.scalar(None, texts.type), texts)
            yield pa.RecordBatch.from_arrays([ids, part, pa.array(fails), kept, goes], names)

    def find_copies(batches):
        trie, rows = Trie(), []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            ends = [None if text is None else trie.insert(text.encode(), k) for k, text in zip(ids, batch.column(3).to_pylist())]
            rows.append((batch.select(names[:3]), ids, ends))
        for batch, ids, ends in rows:
            copy = [end is not None and k is not None and end.least < k for k, end in zip(ids, ends)]
            fails = np.asarray(batch.column(2)) | (np.array(copy, bool).astype(np.int8) << 4)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fails)], names[:3])

    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce(part, F.lit("")).alias("part"), "text").mapInArrow(
        judge, "doc_id long, part string, fails byte, text string, range int"
    )
    return judged.repartitionById(len(cuts) + 1, "range").mapInArrow(find_copies, "doc_id long, part string, fails byte")


def audit(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each step of every order, by part.

    `judged` has doc_id, part and fails; `labels` has doc_id, quality and toxic. kept and removed count documents
    after and at the step. redundant ones fail its filter but went earlier, and unique_fails are those that fail no other
    filter. good_lost and toxic_lost are removed ones with these labels. shapley adds up what the filter removes
    in all orders. Of an id labelled twice, either label counts.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    # Grouped before the join, rows without an id are few.
    rows = judged.groupBy("doc_id", "part", "fails").agg(F.count("*").alias("n")).join(marks, "doc_id", "left")
    every = 1 << len(FILTERS)
    weights = {"docs": F.col("n"), "good": F.expr("n * coalesce(good, 0)"), "toxic": F.expr("n * coalesce(toxic, 0)")}
    held = rows.groupBy("part").agg(
        *[F.array(*[F.sum(F.when(F.col("fails") == bits, n).otherwise(0)) for bits in range(every)]).alias(name) for name, n in weights.items()]
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = F.explode(F.array(*map(F.lit, orders))).alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    bit = "shiftleft(1, ascii(substr(filter_order, {}, 1)) - ascii('A'))"
    seen = "aggregate(sequence(1, step), 0, (bits, k) -> bits | " + bit.format("k") + ")"
    rows = held.select("*", steps[0]).select("*", steps[1]).withColumn("own", F.expr(bit.format("step"))).withColumn("gone", F.expr(f"{seen} & ~own"))

    def total(name: str, condition: str, value: str = "n"):
        return F.expr(f"aggregate(transform({name}, (n, b) -> if({condition}, {value}, 0L)), 0L, (a, b) -> a + b)")

    here = "(b & own) != 0 AND (b & gone) = 0"
    return rows.select(
        "part", "filter_order", "step",
        total("docs", "(b & (own | gone)) = 0").alias("kept"),
        total("docs", here).alias("removed"),
        total("docs", "(b & own) != 0 AND (b & gone) != 0").alias("redundant"),
        total("docs", "b = own").alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
        # Each of the filters that a document fails comes first in an equal share of the orders.
        total("docs", "(b & own) != 0", f"n * {factorial(len(FILTERS))} div bit_count(b)").alias("shapley"),
    )
