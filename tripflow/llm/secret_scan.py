"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that learns from them."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
_CLUES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX = re.compile(rb"[0-9a-f]{32}")

Span = tuple[int, int, int]  # start, number of the kind, end; in code points

OUTSIDE, BEGIN, INSIDE = range(3)
_BYTES = np.arange(256)
_GAPS = ~(np.isin(_BYTES, list(b"+/_.-")) | ~words.PUNCTUATION)
_DIGIT, _UPPER, _LOWER = ((_BYTES >= a) & (_BYTES <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
#: What stands before a token: white space, `=`, `:`, a quotation mark, or anything else.
_BEFORE = np.full(256, 4)
for _n, _signs in enumerate((b" \t\n\r\v\f", b"=", b":", b"\"'`")):
    _BEFORE[list(_signs)] = _n
_WORDS = 1 << 12
#: Sizes of the feature groups: length, shape, sign before, word before, word after, digits in the file.
GROUPS = (16, 72, 5, _WORDS, _WORDS, 4)
_STARTS = np.cumsum((0, *GROUPS[:-1]))
WINDOW = 21  # tokens of a training example


def base_spans(text: str, low: bytes) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that are long enough; `low` is the text in lower case."""
    found = []
    if any(clue in low for clue in _CLUES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"akia" in low:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if _HEX.search(low):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each token, and its features, one number for each group."""
    start, end, owner = words.spans(data, offsets, _GAPS)
    count = lambda mask: (total := np.concatenate(([0], np.cumsum(mask))))[end] - total[start]
    digits, upper, lower = (count(mask[data]) for mask in (_DIGIT, _UPPER, _LOWER))
    kind = _DIGIT[data] * 2 + (_UPPER | _LOWER)[data]
    changes = count(np.concatenate(([False], kind[1:] != kind[:-1])))
    size = end - start
    length = np.minimum(np.where(size < 10, size, 8 + size // 5), 15)
    share = np.where(digits == 0, 0, np.where(digits == size, 5, 1 + 4 * digits // (size + 1)))
    shape = share * 12 + (upper > 0) * 6 + (lower > 0) * 3 + np.minimum(changes // 3, 2)
    before = np.where(np.isin(start, offsets), 0, _BEFORE[data[start - 1]])
    name = (words.hashes(words.LOWER[data], start, end) >> np.uint64(64 - 12)).astype(np.int64)
    same = owner[1:] == owner[:-1]
    last, after = np.zeros_like(name), np.zeros_like(name)
    last[1:], after[:-1] = np.where(same, name[:-1], 0), np.where(same, name[1:], 0)
    file = words.counts(_DIGIT[data], offsets) / np.maximum(np.diff(offsets), 1)
    file = np.searchsorted([0.005, 0.05, 0.2], file)[owner]
    return start, end, owner, np.column_stack((length, shape, before, last, after, file)) + _STARTS


class Model:
    """Weights of features and of neighbouring tags; an inside tag only follows a begin or inside tag."""

    def __init__(self):
        self.features = np.zeros((sum(GROUPS), 3))
        self.features[:, OUTSIDE] = 1 / len(GROUPS)
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e4

    def _may_start(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that could gain anything over an all-outside tagging. A text without any has no secret."""
        t = self.steps - self.steps[OUTSIDE, OUTSIDE]
        gain = scores - scores[:, :1]
        begin = gain[:, BEGIN] + t[:, BEGIN].max() + max(0, t[1:, OUTSIDE].max())
        return (begin > 0) | (gain[:, INSIDE] + t[1:, INSIDE].max() > 0)

    def tag(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of one text's tokens, by Viterbi; outside stands before and after it."""
        steps = self.steps.T.tolist()
        best, back = [0.0, -1e9, -1e9], []
        for row in scores.tolist():
            new, came = [], []
            for tag in range(3):
                a, b, c = best[0] + steps[tag][0], best[1] + steps[tag][1], best[2] + steps[tag][2]
                k = 0 if a >= b and a >= c else 1 if b >= c else 2
                came.append(k)
                new.append((a, b, c)[k] + row[tag])
            back.append(came)
            best = new
        tag = int(np.argmax([best[k] + steps[OUTSIDE][k] for k in range(3)]))
        tags = np.zeros(len(scores), np.int8)
        for k in range(len(scores) - 1, -1, -1):
            tags[k] = tag
            tag = back[k][tag]
        return tags

    def secrets(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """Text number, first and last byte (exclusive) of every run of begin and inside tags."""
        start, end, owner, rows = tokens(data, offsets)
        scores = sum(self.features[rows[:, g]] for g in range(len(GROUPS)))
        edges = np.searchsorted(owner, np.arange(len(offsets)))
        found = []
        for text in np.unique(owner[self._may_start(scores)]).tolist():
            a, b = edges[text], edges[text + 1]
            tags = self.tag(scores[a:b])
            for k in (np.flatnonzero(tags == BEGIN) + a).tolist():
                last = k
                while last + 1 < b and tags[last + 1 - a] == INSIDE:
                    last += 1
                found.append((text, int(start[k]), int(end[last])))
        return found


def train(rows: np.ndarray, tags: np.ndarray, rounds: int = 120, rate: float = 0.3, shrink: float = 1e-3) -> Model:
    """Fit by gradient steps on the likelihood of whole windows; `rows` is windows x tokens x groups."""
    model = Model()
    n, size = tags.shape
    fixed = model.steps <= -1e4
    sums = [np.full_like(model.features, 1e-8), np.full_like(model.steps, 1e-8)]
    flat = rows.reshape(-1, len(GROUPS))
    for _ in range(rounds):
        scores = sum(model.features[rows[:, :, g]] for g in range(len(GROUPS)))
        steps = model.steps
        ahead, behind = np.empty((n, size, 3)), np.zeros((n, size, 3))
        total = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
        ahead[:, 0] = scores[:, 0] + steps[OUTSIDE]
        for k in range(1, size):
            ahead[:, k] = scores[:, k] + total(ahead[:, k - 1, :, None] + steps, 1)
        for k in range(size - 2, -1, -1):
            behind[:, k] = total(steps + (scores[:, k + 1] + behind[:, k + 1])[:, None, :], 2)
        whole = total(ahead[:, -1], 1)
        off = np.eye(3)[tags] - np.exp(ahead + behind - whole[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]).sum((0, 1))
        seen = np.zeros((3, 3))
        np.add.at(seen, (tags[:, :-1], tags[:, 1:]), 1)
        by_feature = np.column_stack(
            [sum(np.bincount(flat[:, g], off[:, :, t].ravel(), len(model.features)) for g in range(len(GROUPS))) for t in range(3)]
        )
        for k, (weights, slope) in enumerate(((model.features, by_feature), (model.steps, seen - pairs))):
            slope = slope / n - shrink * weights * (np.abs(weights) < 1e3)
            sums[k] += slope**2
            weights += rate * slope / np.sqrt(sums[k])
        model.steps[fixed] = -1e4
    return model


def fit(docs: DataFrame, most: int = 20_000, each: int = 4) -> Model:
    """Learn from what the patterns find in at most about `most` different texts, chosen by their hash.

    Examples are windows around up to `each` found values of a text, spread over it, and one window of a text
    without any. So the driver gets at most `most` times `each` windows, whatever the texts hold. The field
    sees no pattern, only shapes and neighbours, and so also tags values that the patterns don't name.
    """
    share = min(1.0, most / max(1, docs.count()))

    def windows(batches):
        for batch in batches:
            rows, tags = [], []
            for _, data, offsets in words.blocks(batch.column(0)):
                start, end, owner, features = tokens(data, offsets)
                edges = np.searchsorted(owner, np.arange(len(offsets)))
                for text, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b - a < WINDOW:
                        continue
                    raw = data[offsets[text] : offsets[text + 1]].tobytes()
                    whole = raw.decode()
                    tag = np.zeros(b - a, np.int8)
                    text_bytes = data[offsets[text] : offsets[text + 1]]
                    places = np.append(np.flatnonzero((text_bytes & 0xC0) != 0x80), len(text_bytes)) + offsets[text]
                    for first, kind, last in base_spans(whole, raw.lower()):
                        if kind == 0:
                            first = ASSIGN.match(whole, first).start(2)
                        k, after = np.searchsorted(end[a:b], places[first], "right"), np.searchsorted(start[a:b], places[last])
                        tag[k:after] = INSIDE  # none for a value of signs only
                        tag[k : min(k + 1, after)] = BEGIN
                    middles = np.flatnonzero(tag == BEGIN)
                    if len(middles) > each:
                        middles = middles[np.linspace(0, len(middles) - 1, each).astype(int)]
                    for middle in middles if len(middles) else [(b - a) // 2]:
                        k = min(max(0, middle - WINDOW // 2), b - a - WINDOW)
                        rows.append(features[a + k : a + k + WINDOW].ravel().tolist())
                        tags.append(tag[k : k + WINDOW].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int64())), pa.array(tags, pa.list_(pa.int64()))], ["rows", "tags"])

    picked = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)).distinct()
    found = picked.mapInArrow(windows, "rows array<long>, tags array<long>")
    some = found.where("exists(tags, t -> t > 0) OR pmod(xxhash64(rows), 5) = 0").toPandas()
    if not any(map(np.any, some["tags"])):
        return Model()
    return train(np.stack(some["rows"]).reshape(len(some), WINDOW, -1), np.stack(some["tags"]))


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and spans (kind, start, end; code points, end exclusive) of every document, by start.

    Kinds are assign, access, hex and field: what the random field tags beside all patterns' matches.
    A NULL text is empty.
    """

    def run(batches):
        for batch in batches:
            found: list[list[Span]] = [[] for _ in range(len(batch))]
            for first, data, offsets in words.blocks(batch.column(1)):
                low = words.LOWER[data].tobytes()
                for text, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    part = low[a:b]
                    if _HEX.search(part) or b"akia" in part or any(clue in part for clue in _CLUES):
                        found[first + text] = base_spans(data[a:b].tobytes().decode(), part)
                tagged = model.secrets(data, offsets)
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80))) if tagged else None
                for text, a, b in tagged:
                    a, b = (int(points[x] - points[offsets[text]]) for x in (a, b))
                    if all(b <= s or a >= e for s, _, e in found[first + text]):
                        found[first + text].append((a, len(KINDS), b))
            kinds = (*KINDS, "field")
            spans = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(each)] for each in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
