"""Byte-level BPE tokens of whole texts, from a vocabulary file of ranks."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary's texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The vocabulary's special token. The rank file leaves it out; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"


def read_vocabulary(path: str) -> bytes:
    """The rank file's content. It is read once and sent along, so executors need no copy."""
    return Path(path).read_bytes()


class Encoder:
    """Encodes whole texts; `END_OF_TEXT` in a text is one token, or plain text without `special`."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        ranks = ranks | {token.encode(): number for token, number in special.items()}
        self.bytes = {number: token for token, number in ranks.items()}
        #: How many bytes each token has.
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, text: str | None, special: bool = True) -> np.ndarray:
        found = self._encoding.encode(text or "", allowed_special="all") if special else self._encoding.encode_ordinary(text or "")
        return np.fromiter(found, np.dtype("<u4"), len(found))
