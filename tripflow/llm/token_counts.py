"""Token counts of a document's sections from one encoding of the whole document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.tokens import Encoder

RULES = ("first", "last", "most")


def attribute(begins: np.ndarray, widths: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section, given the bytes at which sections begin and each token's bytes.

    A token over a boundary belongs to the section of its first byte, of its last, or to the one
    that holds most of it; of equal shares the earlier section gets it.
    """
    ends = np.cumsum(widths)
    first = np.searchsorted(begins, ends - widths, "right") - 1
    last = np.searchsorted(begins, ends - 1, "right") - 1
    owner = {"first": first, "last": last}.get(rule)
    if owner is None:
        owner = first.copy()
        edges = np.append(begins, ends[-1] if len(ends) else 0)
        for t in np.flatnonzero(first != last):
            cuts = np.clip(edges[first[t] : last[t] + 2], ends[t] - widths[t], ends[t])
            owner[t] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(begins))


def section_tokens(docs: DataFrame, vocabulary: bytes, rule: str = "first") -> DataFrame:
    """doc_id, section (from 0), start and end (code points, end exclusive) and n_tokens of every line.

    A section is a line with its line feed. The counts of a document add up to the tokens of its whole
    text. A NULL or empty text has one empty section with no token. Repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            parts = []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                begins = np.concatenate(([0], np.flatnonzero(data[:-1] == 10) + 1))
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                n = attribute(begins, encoder.widths[encoder.ids(text)], rule)
                edges = chars[np.append(begins, len(data))]
                parts.append((np.full(len(begins), row), np.arange(len(begins)), edges[:-1], edges[1:], n))
            row, section, *rest = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(section.astype(np.int32)), *map(pa.array, rest)],
                ["doc_id", "section", "start", "end", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, section int, start long, end long, n_tokens long"
    )
