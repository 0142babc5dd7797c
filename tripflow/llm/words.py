"""Words of whole batches of texts as arrays: positions and hashes without a Python step for each word.

Text columns arrive in Arrow batches. `blocks` cuts a batch into runs of texts of about
2 MB, so that the arrays below stay small however many rows a batch has; one longer text is
a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that powers can be divided out modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.arange(256)

#: The white space of `[\x20\x09-\x0D]`.
SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_DIGITS = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_LETTERS = _UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
#: All but letters, digits and the bytes of other alphabets.
PUNCTUATION = ~(_LETTERS | _DIGITS)
#: All but letters.
NON_LETTERS = ~_LETTERS
#: A-Z to a-z.
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)


def blocks(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and text offsets of runs of texts; NULL is an empty text."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, raw = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, a run of bytes that are not in `gaps`."""
    inside = ~gaps[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]  # words end where texts do
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))


def finer(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same spans, but each Chinese or Japanese character is one of its own: such texts have no spaces."""
    signs = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    signs = signs[data[np.minimum(signs + 1, len(data) - 1)] >= 128]
    if not len(signs) or not len(start):
        return start, end, owner
    cuts = np.unique(np.concatenate((start, signs, signs + 3)))
    inside = np.searchsorted(start, cuts, "right") - 1
    keep = (inside >= 0) & (cuts < end[inside])
    cuts, inside = cuts[keep], inside[keep]
    return cuts, np.minimum(np.append(cuts[1:], len(data)), end[inside]), owner[inside]


def without_marks(data: np.ndarray) -> np.ndarray:
    """The bytes with spaces for the punctuation beyond ASCII: curly quotes, dashes, and Chinese and full-width signs."""
    lead = np.flatnonzero((data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81)) | (data[:-2] == 0xE3) & (data[1:-1] == 0x80)
                          | (data[:-2] == 0xEF) & (data[1:-1] == 0xBC) & (data[2:] < 0x90))
    data = data.copy()
    for k in range(3):
        data[lead + k] = 32
    return data


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """The same 64-bit values, one to one, with every bit depending on all."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every span: differences of one running polynomial over the bytes."""
    up, down = _power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=running[1:])
    return mixed((running[end] - running[start]) * down[start])


def windows(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each `size` consecutive words of one text, and the number of the first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    whole = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mixed(total[whole]), whole


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are marked."""
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
