"""How two tokenizers cut the same texts: groups of tokens that end together, and which tokens they pair.

Every distinct text is encoded and aligned once. Blocks of aligned texts are written with their links.
Each block then asks for the corpus-wide counts of the pairs it has, once each, so what is shuffled
depends on how many pairs a block has and not on how many tokens.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokens import Encoder
from tripflow.session import new_run_dir

BLOCK = 1 << 21  # characters of text; one longer text is a block of its own
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = (
    "block long, digests array<string>, n_a array<long>, n_b array<long>, n_links array<long>, groups array<string>, "
    "links array<int>, pairs array<long>, counts array<long>"
)


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each piece stands for: U+2581 is a space, and <0xHH> a single byte."""
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]


class Aligner:
    """Aligns the byte-level tokens (A) of a space and a text with the pieces (B) of the text."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self._a, self._b = Encoder(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        b_bytes = piece_bytes(self._b)
        self._bytes = [self._a.bytes.get(k, b"") for k in range(len(self._a.widths))] + b_bytes
        self._widths = np.array([len(token) for token in self._bytes])
        self._first_b = len(self._a.widths)
        numbers = [str(k if k < self._first_b else k - self._first_b) for k in range(len(self._bytes))]
        # How a token is written inside a group, and as the last of its side.
        self._written = [f"{n}," for n in numbers] + [n + ("|" if k < self._first_b else ";") for k, n in enumerate(numbers)]

    def align(self, text: str):
        """Tokens of A and of B, linked pairs (A id << 32 | B id) and the groups as text; None if the bytes differ."""
        a = self._a.ids(" " + text, special=False).astype(np.int64)
        b = np.array(self._b.encode(text), np.int64) + self._first_b
        whole = f" {text}".encode()
        if any(b"".join(map(self._bytes.__getitem__, side.tolist())) != whole for side in (a, b)):
            return None
        a_ends, b_ends = np.cumsum(self._widths[a]), np.cumsum(self._widths[b])
        place = np.searchsorted(a_ends, b_ends)
        last_b = np.flatnonzero(a_ends[place] == b_ends)
        last_a = place[last_b]
        pairs = a[last_a] << 32 | b[last_b] - self._first_b
        group = np.concatenate((2 * np.searchsorted(last_a, np.arange(len(a))), 2 * np.searchsorted(last_b, np.arange(len(b))) + 1))
        written = np.concatenate((a, b))
        written[last_a] += len(self._bytes)
        written[len(a) + last_b] += len(self._bytes)
        written = written[np.argsort(group, kind="stable")]
        return len(a), len(b), pairs, "".join(map(self._written.__getitem__, written.tolist()))[:-1]


def _aligned_blocks(texts: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """One row for each block of distinct texts: their measures, links, and pairs with counts over all copies."""

    def run(batches):
        aligner = Aligner(vocabulary, model)
        number, size, found = TaskContext.get().partitionId() << 32, 0, []

        def block():
            digests, copies, a, b, pairs, groups = zip(*found)
            n_links = [len(p) for p in pairs]
            distinct, links = np.unique(np.concatenate(pairs), return_inverse=True)
            counts = np.zeros(len(distinct), np.int64)
            np.add.at(counts, links, np.repeat(copies, n_links))
            row = [number, digests, a, b, n_links, groups, links.astype(np.int32), distinct, counts]
            kinds = [pa.int64(), *map(pa.list_, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))]
            columns = [pa.array([row[0]], kinds[0])]
            columns += [pa.ListArray.from_arrays([0, len(v)], pa.array(v, kind.value_type)) for v, kind in zip(row[1:], kinds[1:])]
            return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _ALIGNED.split(", ")])

        for batch in batches:
            for text, copies in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                if (aligned := aligner.align(text)) is None:
                    continue
                a, b, pairs, groups = aligned
                digest, groups = (hashlib.sha256(t.encode()).hexdigest() for t in (text, groups))
                found.append((digest, copies, a, b, pairs, groups))
                size += len(text)
                if size >= BLOCK:
                    yield block()
                    number, size, found = number + 1, 0, []
        if found:
            yield block()

    return texts.mapInArrow(run, _ALIGNED)


def _scored(batches):
    """Measures of every text of a block from its links and the corpus-wide counts of its pairs."""
    for batch in batches:
        for row in range(len(batch)):
            digests, a, b, n_links, groups, links, place, total, best = (batch.column(k)[row].values for k in range(9))
            counts, highest = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            counts[np.asarray(place)], highest[np.asarray(place)] = np.asarray(total), np.asarray(best)
            links = np.asarray(links)
            ends = np.concatenate(([0], np.cumsum(np.asarray(n_links))))
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[links])))[ends]) for values in (highest, counts)]
            columns = [digests, a, b, n_links, n_links, *map(pa.array, sums), groups]
            yield pa.RecordBatch.from_arrays(columns, ["digest", *MEASURES, "groups_sha256"])


def alignments(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """doc_id, tokens of either side, groups, links, and how common the linked pairs are in all documents.

    Groups end where a token of each side ends; there the last two are linked. count_sum adds up how many links of
    all documents, copies included, pair the same two tokens, and n_best counts links whose piece is paired with
    no other token more often; ties are best, too.

    One row for each document, repeated rows included; other columns are left out. NULL and empty texts, and
    those that the pieces do not spell exactly, have zeros and an empty digest. Very long texts are aligned whole.
    """
    spark = docs.sparkSession
    filled = docs.select("doc_id", "text").where("text != ''")
    target = f"{new_run_dir(spark, 'alignment')}/blocks"
    _aligned_blocks(filled.groupBy("text").agg(F.count("*").alias("copies")), vocabulary, model).write.parquet(target)
    blocks = spark.read.parquet(target)

    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("total"))
    piece = F.expr("pair & 4294967295").alias("piece")
    highest = pairs.groupBy(piece).agg(F.max("total").alias("highest"))
    known = pairs.select("pair", "total", piece).join(highest, "piece").select("pair", "total", F.expr("int(total = highest)").alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(known, "pair")
    told = asked.groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("told"))
    measured = (
        blocks.join(told, "block")
        .select("digests", "n_a", "n_b", "n_links", "groups", "links", "told.place", "told.total", "told.best")
        .mapInArrow(_scored, "digest string, " + ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string")
    )
    # A text without tokens is looked up by its id, which no digest equals, so that no task gets them all.
    key = F.when(F.col("text") != "", F.sha2("text", 256)).otherwise(F.col("doc_id").cast("string")).alias("digest")
    found = docs.select("doc_id", key).join(measured, "digest", "left")
    return found.select("doc_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
