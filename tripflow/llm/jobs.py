"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    decontamination,
    filter_audit,
    line_templates,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    text_quality,
    token_alignment,
    token_counts,
    tokens,
    toxicity,
    url_reputation,
    word_pieces,
)
from tripflow.llm.labelled import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names: the byte-level one of 50,257 ids unless named."""
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, most=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary(), capacity=2048)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in parts."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), vocabulary())


def _judged(scored: DataFrame, score: str, least: float, *more: str) -> DataFrame:
    """Scores with held_out, which marks documents whose labels nothing was learnt from."""
    verdict = (F.col(score) >= least).cast("int")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col(score).alias("score"), verdict.alias("predicted"), *more)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = text_quality.fit(docs, _table(spark, folder, "labels"))
    return _judged(text_quality.with_scores(docs, model), "quality", 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, with the labelled examples nearest to it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return _judged(toxicity.with_scores(docs, model), "toxicity", 0.5, "evidence")


#: The site rules of the crawl, as (verdict, host, path).
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by the site rules, or else by its host's reputation.

    A page's URL names the document cut from it, whose quality label is the page's outcome.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("good"))
    host, path = url_reputation.host_and_path()
    named = F.regexp_extract(path, r"/(\d{1,18})(?:\D|$)", 1)
    cut = pages.select(host.alias("host"), F.nullif(named, F.lit("")).cast("long").alias("doc_id"))
    return url_reputation.judged(pages, cut.join(labels, "doc_id", "left").select("host", "good"), SITE_RULES)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(docs)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics, and whether the base check and the learnt rules keep it."""
    return quality_rules.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(docs))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind != 'field')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source at every step of every order."""
    return filter_audit.audit(filter_audit.verdicts(_table(spark, folder, "documents")), _table(spark, folder, "labels"))


def word_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count in the lower-case vocabulary, with digests of its ids and decoded text."""
    return word_pieces.encoded(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its sentence pieces."""
    return token_alignment.alignments(_table(spark, folder, "documents"), vocabulary(), vocabulary("piece_bpe_32k.model"))
