"""Toxicity of documents by their nearest labelled examples: exact TF-IDF cosine over a block-max index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words
from tripflow.llm.components import kept
from tripflow.llm.labelled import training_rows

STEMS = (4, 6)  # characters
LEVELS = 3  # a word seen at least once, twice and four times counts as one, two and three terms
BLOCK = 64  # examples
_LEVEL = np.uint64(3)  # the bits of a term that hold its level
_WHOLE = np.uint64(4)  # set for whole words that are longer than their beginnings
_KIND = _LEVEL | _WHOLE
WHOLE_WEIGHT = 0.3  # of whole words: they tell apart what begins alike, but their beginnings tell more about new forms


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word and of its beginnings, for endings vary; A-Z count as a-z.

    Chinese and Japanese texts have no spaces; there the terms are every two neighbouring characters.
    """
    data = words.LOWER[data]
    start, end, owner = words.spans(data, offsets, words.NON_LETTERS)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(letters, start)
    found, rest = [], np.arange(len(start))
    for stem in STEMS:
        cut = np.minimum(letters[np.minimum(first[rest] + stem, len(letters) - 1)], end[rest])
        found.append((start[rest], cut, owner[rest]))
        rest = rest[cut < end[rest]]
    whole = (words.hashes(data, start[rest], end[rest]) & ~_KIND) | _WHOLE, owner[rest]
    one, last, text = words.finer(data, start, end, owner)
    if len(one) > len(start):
        both = np.flatnonzero((last[:-1] == one[1:]) & (text[:-1] == text[1:]))
        found.append((one[both], last[both + 1], text[both]))
    start, end, owner = map(np.concatenate, zip(*found))
    return np.append(words.hashes(data, start, end) & ~_KIND, whole[0]), np.append(owner, whole[1])


def with_levels(term: np.ndarray, owner: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and text numbers, by text, with a term for each level that a count reaches.

    Cosines ignore how long vectors are, so without levels one passing mention would equal many.
    """
    reached = [np.flatnonzero(count >= 1 << level) for level in range(LEVELS)]
    term = np.concatenate([term[some] | np.uint64(level) for level, some in enumerate(reached)])
    owner = np.concatenate([owner[some] for some in reached])
    order = np.argsort(owner, kind="stable")
    return term[order], owner[order]


class Vocabulary:
    """The terms that vectors have, found in a text's terms by a bit table and a binary search."""

    def __init__(self, chosen: np.ndarray):
        self.terms = np.sort(chosen.astype(np.int64).view(np.uint64))
        self._words = np.unique(self.terms & ~_LEVEL)
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self._words >> np.uint64(44)] = True

    def numbers(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are in the vocabulary, and their numbers there."""
        known = np.flatnonzero(np.isin(term, self.terms))
        return known, np.searchsorted(self.terms, term[known])

    def found(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and term number of the terms in each text, by text."""
        term, owner = terms(data, offsets)
        seen = self._seen[term >> np.uint64(44)]
        term, owner = term[seen], owner[seen]
        size = max(1, len(self._words))
        place = np.minimum(np.searchsorted(self._words, term), size - 1)
        same = self._words[place] == term if len(self._words) else np.zeros(0, bool)
        pairs, count = np.unique(owner[same] * size + place[same], return_counts=True)
        term, owner = with_levels(self._words[pairs % size], pairs // size, count)
        known, number = self.numbers(term)
        return owner[known], number


class Index:
    """Labelled examples as inverted lists, with each term's largest weight in every block of examples."""

    def __init__(self, ids, labels, examples, term, weight):
        """`examples`, `term` and `weight` are the entries of unit vectors; ids and labels go by example."""
        heaviest = np.full(len(ids), -1)
        order = np.argsort(weight, kind="stable")
        heaviest[examples[order]] = term[order]
        by_term = np.argsort(heaviest, kind="stable")  # alike examples share a block, so that bounds are tight
        rank = np.empty(len(ids), np.int64)
        rank[by_term] = np.arange(len(ids))
        self.ids, self.labels = np.asarray(ids)[by_term], np.asarray(labels, float)[by_term]
        self.blocks = -(-len(ids) // BLOCK)
        examples = rank[examples]
        order = np.lexsort((examples, term))
        self.examples, self.weights, term = examples[order], weight[order], term[order]
        self.terms = int(term.max(initial=-1)) + 1
        cell = term * self.blocks + self.examples // BLOCK
        self.starts = np.searchsorted(cell, np.arange(self.terms * self.blocks + 1))
        self.highest = np.zeros(self.terms * self.blocks)
        np.maximum.at(self.highest, cell, self.weights)
        self.highest = self.highest.reshape(self.terms, self.blocks)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above 0 and these cosines; of equal ones, the earlier stand first.

        Blocks are scored in the order of their bounds, until no bound reaches the k-th cosine.
        """
        known = term < self.terms
        term, weight = term[known], weight[known]
        bounds = weight @ self.highest[term] if len(term) else np.zeros(0)
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            first = self.starts[term * self.blocks + block]
            size = self.starts[term * self.blocks + block + 1] - first
            entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            scores = np.bincount(self.examples[entry] - block * BLOCK, np.repeat(weight, size) * self.weights[entry], BLOCK)
            there = np.flatnonzero(scores > 0)
            best, cosines = np.append(best, there + block * BLOCK), np.append(cosines, scores[there])
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines


class Model:
    """Vocabulary, inverse document frequencies, examples, and the share of toxic ones among texts without a telling term."""

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, index: Index, prior: float, neighbours: int):
        self.vocabulary, self.idf, self.index, self.prior, self.neighbours = vocabulary, idf, index, prior, neighbours

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Score and nearest examples' ids of every text.

        Each neighbour votes with its cosine, and the share for texts without a telling term with a weight of one.
        """
        scores, evidence = np.full(len(column), self.prior), [[] for _ in range(len(column))]
        for first, data, offsets in words.blocks(column):
            text, term = self.vocabulary.found(data, offsets)
            weight = self.idf[term]
            cuts = np.flatnonzero(np.diff(text, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(text)]):
                near, cosine = self.index.nearest(term[a:b], weight[a:b] / np.linalg.norm(weight[a:b]), self.neighbours)
                scores[first + text[a]] = (cosine @ self.index.labels[near] + self.prior) / (cosine.sum() + 1)
                evidence[first + text[a]] = self.index.ids[near].tolist()
        return scores, evidence


def fit(docs: DataFrame, labels: DataFrame, most: int = 10_000, neighbours: int = 10, chance: float = 1.0) -> Model:
    """Learn from about `most` labelled documents; document frequencies are those of all documents.

    Vectors have the terms whose presence depends on the label, by a log-likelihood ratio so high that
    among all terms of the sample about `chance` of them would reach it by chance.
    """

    def distinct_terms(batches):
        for batch in batches:
            for first, data, offsets in words.blocks(batch.column(1)):
                term, owner = terms(data, offsets)
                order = np.lexsort((term, owner))
                term, owner = term[order], owner[order]
                new = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])))[: len(term)])
                term, owner = with_levels(term[new], owner[new], np.diff(np.append(new, len(term))))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)), pa.array(term.view(np.int64))
                )
                rows = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), lists], ["doc_id", "label", "terms"])

    sample = kept(
        training_rows(docs, labels, "toxic", most)
        .select(F.col("doc_id").cast("long"), "text", "label")
        .mapInArrow(distinct_terms, "doc_id long, label int, terms array<long>")
    )
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counted = sample.select("label", F.explode("terms").alias("term")).groupBy("term")
    counted = kept(counted.agg(F.count("*").alias("n"), F.sum("label").alias("k")))
    least = 2 * np.log(max(counted.count(), 2) / chance)
    cells = (("k", f"n * {toxic / max(total, 1)}D"), ("n - k", f"n * {1 - toxic / max(total, 1)}D"),
             (f"{toxic} - k", f"({total} - n) * {toxic / max(total, 1)}D"), (f"{total - toxic} - (n - k)", f"({total} - n) * {1 - toxic / max(total, 1)}D"))
    ratio = " + ".join(f"if({o} > 0, 2 * ({o}) * ln(({o}) / ({e})), 0)" for o, e in cells)
    chosen = [r["term"] for r in counted.where(f"{ratio} >= {least}").select("term").collect()] if total else []
    vocabulary = Vocabulary(np.array(chosen, np.int64))

    def frequencies(batches):
        found, rows = np.zeros(len(vocabulary.terms) + 1, np.int64), 0
        for batch in batches:
            for _, data, offsets in words.blocks(batch.column(0)):
                found[:-1] += np.bincount(vocabulary.found(data, offsets)[1], minlength=len(found) - 1)
                rows += len(offsets) - 1
        found[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    held = docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(len(vocabulary.terms) + 1)
    n[[r["term"] for r in held]] = [r["n"] for r in held]
    idf = (np.log((n[-1] + 1) / (n[:-1] + 1)) + 1) * np.where(vocabulary.terms & _WHOLE, WHOLE_WEIGHT, 1)

    def telling(batches):
        for batch in batches:
            lists = batch.column(2)
            known, number = vocabulary.numbers(np.asarray(lists.flatten()).view(np.uint64))
            edges = np.searchsorted(known, np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists))))))
            numbers = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(number))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), numbers], ["doc_id", "label", "terms"])

    examples = sample.mapInArrow(telling, "doc_id long, label int, terms array<long>").where("size(terms) > 0").orderBy("doc_id").collect()
    entry = np.repeat(np.arange(len(examples)), [len(r["terms"]) for r in examples])
    term = np.array([t for r in examples for t in r["terms"]], np.int64)
    silent, silent_toxic = total - len(examples), toxic - sum(r["label"] for r in examples)
    prior = min((silent_toxic + 1) / (silent + 2), 0.49)  # without any evidence no text is called toxic
    norms = np.sqrt(np.bincount(entry, idf[term] ** 2, len(examples)))
    index = Index([r["doc_id"] for r in examples], [r["label"] for r in examples], entry, term, idf[term] / norms[entry])
    return Model(vocabulary, idf, index, prior, neighbours)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with toxicity (0 to 1) and evidence, the ids of the nearest labelled examples.

    Columns of these names are replaced. A NULL or empty text, or one without a telling term, gets the
    share of toxic ones among such labelled texts, under one half.
    """
    docs = docs.drop("toxicity", "evidence")
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            scores, evidence = model.score(batch.column(at))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], [*batch.schema.names, "toxicity", "evidence"]
            )

    more = [T.StructField("toxicity", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *more]))
