"""Labelled documents to learn from: split by id, and bounded in number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The document's fold from 0, by the CRC-32 of its id as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text, label (0 or 1) and fold of about `most` labelled documents at most, never of fold 0.

    Which ones depends on their ids alone. Rows without an id or a label are left out; of an id that is
    labelled twice, the lower label counts.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"), fold().alias("fold"))
        .where("fold > 0 AND label IN (0, 1)")
        .groupBy("doc_id", "fold")
        .agg(F.min("label").alias("label"))
    )
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(picked, "doc_id")
