"""Boilerplate lines by a log-template tree: lines alike but for variable fields share a template."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words
from tripflow.llm.components import kept

DEPTH = 3  # leading words that choose a leaf, besides the number of words
LEAF_BITS = 24
MARKS = 16
OWN = 6  # marks that no other text has, for a text to be one of its own
_FIELD = np.uint64(1)  # stands for a word with a digit


class Lines:
    """The lines of a block of texts: leaf, hash and words of each, and the text they are in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 10) + 1
        self.begins = np.unique(np.concatenate((offsets[:-1], breaks[breaks < len(data)])))
        self.begins = self.begins[self.begins < len(data)]
        self.owner = np.searchsorted(offsets, self.begins, "right") - 1
        low = words.LOWER[data]
        start, end, _ = words.spans(low, offsets)
        digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58))))
        self.words = np.where(digits[end] > digits[start], _FIELD, words.hashes(low, start, end))
        self.first = np.searchsorted(start, self.begins)
        self.last = np.append(self.first[1:], len(start))
        self.sizes = self.last - self.first
        self.hash = words.hashes(self.words, self.first, self.last)
        top = words.hashes(self.words, self.first, np.minimum(self.last, self.first + DEPTH))
        self.leaf = words.mixed(top + self.sizes.astype(np.uint64))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _listed(rows: np.ndarray, there: np.ndarray) -> pa.Array:
    """The rows as lists where `there` is set, else NULL."""
    ends = np.concatenate(([0], np.cumsum(there * rows.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(rows.ravel()), mask=pa.array(~there))


def _marks(numbers: DataFrame) -> np.ndarray:
    """2^24 bits, set where `mark` has a row: a fixed size for any corpus."""
    packed = numbers.groupBy(F.expr("mark >> 6").alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))").alias("bits"))
    table = np.zeros(1 << (LEAF_BITS - 6), np.int64)
    for row in packed.toLocalIterator():
        table[row["slot"]] = row["bits"]
    return table.view(np.uint64)


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    top = hashes >> np.uint64(64 - LEAF_BITS)
    return (table[top >> np.uint64(6)] >> (top & np.uint64(63))) & np.uint64(1) > 0


def _busy_leaves(docs: DataFrame, least: int) -> np.ndarray:
    """Marks of the leaves that lines of `least` or more texts may share."""

    def run(batches):
        for batch in batches:
            for _, data, offsets in words.blocks(batch.column(0)):
                lines = Lines(data, offsets)
                mark = (lines.leaf[lines.sizes > 0] >> np.uint64(64 - LEAF_BITS)).astype(np.int64)
                texts = np.unique(lines.owner[lines.sizes > 0] << LEAF_BITS | mark) & ((1 << LEAF_BITS) - 1)
                mark, n = np.unique(texts, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(n)], ["mark", "n"])

    return _marks(docs.select("text").mapInArrow(run, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _sketches(lines: Lines, texts: int) -> np.ndarray:
    """For each text, `MARKS` of its word pairs, the least by different orders; copies have most of them in common."""
    found = np.zeros((texts, MARKS), np.uint64)
    owner = np.repeat(lines.owner, lines.sizes)
    found[owner] = lines.words[:, None]  # for texts of one word
    pairs, first = words.windows(lines.words, owner, 2)
    if len(pairs):
        starts = np.flatnonzero(np.diff(owner[first], prepend=-1))
        for k in range(MARKS):
            found[owner[first[starts]], k] = np.minimum.reduceat(pairs * words.mixed(np.array([2 * k + 3], np.uint64) << np.uint64(40) | np.uint64(1)), starts)
    return found


def _in_different_texts(found: DataFrame, recurring: DataFrame, least: int, share: float) -> DataFrame:
    """The templates that `least` or more different texts hold, where a group of copies is one text.

    A document with n copies counts as 1/n, so groups need no formation and the order of rows doesn't matter. n is how
    many documents have a mark of its sketch, for the mark that is `OWN`-th from the rarest. So a text that shares a
    passage with others, but has about as much of its own, counts as one. Now and then a copy is changed so much that
    it counts as one, too; hence `share` of the documents with the template must be different texts.
    """
    marks = found.where("marks IS NOT NULL").select("doc_id", F.posexplode("marks").alias("place", "mark"))
    common = marks.groupBy("place", "mark").agg(F.count("*").alias("copies"))
    copies = marks.join(common, ["place", "mark"]).groupBy("doc_id").agg(F.sort_array(F.collect_list("copies"))[OWN - 1].alias("copies"))
    held = found.select("doc_id", "line").join(recurring, "line").groupBy("doc_id", "template").agg(F.first("docs").alias("docs"))
    texts = held.join(copies, "doc_id", "left").groupBy("template").agg(F.sum(1 / F.coalesce("copies", F.lit(1))).alias("texts"), F.first("docs").alias("docs"))
    return texts.where((F.round("texts", 6) >= least) & (F.round("texts", 6) >= share * F.col("docs"))).select("template")


def recurring_lines(docs: DataFrame, least: int = 5, fixed: float = 0.8, share: float = 0.2) -> DataFrame:
    """doc_id and line (a hash) of the lines whose template occurs in `least` or more otherwise different texts.

    Copies of one text count once; for `share`, see `_in_different_texts`. The order of the rows doesn't matter.

    Words with a digit are variable fields. Below a leaf, so is a word that fewer than `least`
    documents have at its place. A template needs a share of `fixed` words that are no fields of
    the second kind.
    """
    busy = _busy_leaves(docs, least)

    def run(batches):
        for batch in batches:
            for first, data, offsets in words.blocks(batch.column(1)):
                lines = Lines(data, offsets)
                hit = np.flatnonzero(_marked(busy, lines.leaf) & (lines.sizes > 0))
                _, one = np.unique(np.rec.fromarrays((lines.owner[hit], lines.hash[hit])), return_index=True)
                hit = hit[one]
                new = np.diff(lines.owner[hit], prepend=-1) > 0  # a text's sketch goes with its first line
                marks = _sketches(lines, len(offsets) - 1)[lines.owner[hit[new]]]
                ends = np.concatenate(([0], np.cumsum(lines.sizes[hit])))
                inside = np.repeat(lines.first[hit] - ends[:-1], lines.sizes[hit]) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lines.owner[hit] + first)),
                        _signed(lines.leaf[hit]),
                        _signed(lines.hash[hit]),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _signed(lines.words[inside])),
                        _listed(marks, new),
                    ],
                    ["doc_id", "leaf", "line", "words", "marks"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = kept(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, leaf long, line long, words array<long>, marks array<long>"))
    lines = found.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.any_value("words").alias("words"))
    placed = kept(lines.select("leaf", "line", "n", F.posexplode("words").alias("place", "word")))
    common = placed.groupBy("leaf", "place", "word").agg(F.sum("n").alias("held")).where(F.col("held") >= least)
    templates = (
        placed.join(common, ["leaf", "place", "word"], "left")
        .withColumn("word", F.when(F.col("held").isNotNull(), F.col("word")))
        .groupBy("leaf", "line")
        .agg(
            F.any_value("n").alias("n"),
            (F.count("word") / F.count("*")).alias("fixed"),
            F.sum(F.xxhash64("place", "word").cast("decimal(38,0)")).alias("template"),
        )
        .where(F.col("fixed") >= fixed)
    )
    docs_with = templates.groupBy("leaf", "template").agg(F.sum("n").alias("docs")).where(F.col("docs") >= least)
    recurring = kept(templates.join(docs_with, ["leaf", "template"]).select(F.xxhash64("leaf", "template").alias("template"), "line", "docs"))
    shared = recurring.join(_in_different_texts(found, recurring, least, share), "template")
    return found.select("doc_id", "line").join(shared.select("line").distinct(), "line")


def without_recurring_lines(docs: DataFrame, least: int = 5, fixed: float = 0.8) -> DataFrame:
    """The documents without lines whose template recurs, and n_dropped, how many lines went.

    Copies lose them too, and keep the lines that only their copies share: near-duplicate removal may judge
    those. A column named n_dropped is replaced. Rows with one doc_id, NULL included, count as one document; NULL texts stay.
    """
    lists = recurring_lines(docs, least, fixed).groupBy("doc_id").agg(F.collect_set("line").alias("__lines"))
    docs = docs.drop("n_dropped")
    lists = lists.withColumnRenamed("doc_id", "__id")
    joined = docs.join(lists, docs["doc_id"].eqNullSafe(lists["__id"]), "left").drop("__id")
    names, at = [*docs.columns, "n_dropped"], docs.columns.index("text")

    def run(batches):
        for batch in batches:
            lists = batch.column(len(names) - 1)
            dropped = np.zeros(len(batch), np.int64)
            listed = np.flatnonzero(np.asarray(pc.is_valid(lists)))
            texts = batch.column(at)
            changed = {}
            for row in listed.tolist():
                for _, data, offsets in words.blocks(texts.slice(row, 1)):
                    lines = Lines(data, offsets)
                    gone = np.isin(lines.hash.view(np.int64), np.asarray(lists[row].values)) & (lines.sizes > 0)
                    if gone.any():
                        edges = np.append(lines.begins, len(data))
                        changed[row] = b"".join(data[edges[k] : edges[k + 1]].tobytes() for k in np.flatnonzero(~gone)).decode()
                        dropped[row] = gone.sum()
            if changed:
                new = texts.to_pylist()
                for row, text in changed.items():
                    new[row] = text
                texts = pa.array(new, texts.type)
            columns = batch.columns[:-1]
            columns[at] = texts
            yield pa.RecordBatch.from_arrays([*columns, pa.array(dropped)], names)

    return joined.mapInArrow(run, T.StructType([*docs.schema, T.StructField("n_dropped", T.LongType())]))
