"""Byte-pair encoding with word ends, and back: parts of a word and the ranks between them as arrays.

The vocabulary file names its own special tokens, word pattern and end-of-word mark. Texts are put
into Unicode's composed form and lower case; white space only parts words. Which characters are
letters follows the Unicode tables of the installed `regex`.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SHORT = 128  # parts; scanning all ranks of a longer word for each merge would take too long
REMEMBERED = 1 << 19  # words


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it is printable, else one from 256 on."""
    spare = map(chr, range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(spare) for b in range(256)]


class WordPieces:
    """Encodes and decodes whole texts. Special tokens in a text are single tokens."""

    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        numbers, suffix = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.tokens = {number: token for token, number in (numbers | special).items()}
        self._special = special
        self._parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = _byte_letters()
        self._inner = [numbers[letter] for letter in letters]
        self._last = [numbers[letter + suffix] for letter in letters]
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in file["model"]["merges"]]
        self._ranks = {(numbers[a], numbers[b]): rank for rank, (a, b) in enumerate(merges)}
        self._joined = [numbers[a + b] for a, b in merges]
        self._none = len(merges)
        self.word = lru_cache(REMEMBERED)(self._word)

    def _word(self, word: str) -> list[int]:
        data = word.encode()
        parts = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        return self._short(parts) if len(parts) <= SHORT else self._long(parts)

    def _short(self, parts: list[int]) -> list[int]:
        """Merge the pair of lowest rank, the first of equals, until no pair has a rank."""
        rank, none = self._ranks.get, self._none
        ranks = [rank(pair, none) for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            parts[k] = self._joined[least]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), none)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), none)
        return parts

    def _long(self, parts: list[int]) -> list[int]:
        """The same merges with the ranks in a heap; a part that is gone is None."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap = [(rank, k) for k, pair in enumerate(pairwise(parts)) if (rank := self._ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            least, k = heapq.heappop(heap)
            right = after[k]
            if parts[k] is None or right == len(parts) or self._ranks.get((parts[k], parts[right])) != least:
                continue
            parts[k], parts[right], after[k] = self._joined[least], None, after[right]
            if after[k] < len(parts):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(parts):
                    rank = self._ranks.get((parts[left], parts[after[left]]))
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [part for part in parts if part is not None]

    def encode(self, text: str | None) -> list[int]:
        found: list[int] = []
        for part in self._parts.split(text or "") if self._parts else [text or ""]:
            if part in self._special:
                found.append(self._special[part])
            elif part:
                # Each letter by itself, so a final sigma is like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += chain.from_iterable(map(self.word, self._words.findall(part)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary spells them, parted by spaces: it has no rule for joining them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids (decimal, parted by spaces) and of the decoded text.

    One row for each document, repeated rows included; other columns are left out. NULL and empty texts have
    no tokens. Very long texts and words are encoded whole. An empty table gives an empty one.
    """

    def run(batches):
        pieces = WordPieces(vocabulary)
        decimals = {number: str(number) for number in pieces.tokens}
        for batch in batches:
            found = []
            for text in batch.column(1):
                ids = pieces.encode(text.as_py())
                listed = " ".join(map(decimals.__getitem__, ids))
                found.append((len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, pieces.decode(ids)))))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
