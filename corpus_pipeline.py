"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, folder), judges all that its predecessor kept, and returns the
documents that stay with the same columns; the last returns the packed pieces. `folder` holds the
other tables: labels for the toxicity filter, benchmark for decontamination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, line_templates, packing, simhash, toxicity
from tripflow.llm.jobs import vocabulary
from tripflow.session import new_run_dir


def _with_rows(docs: DataFrame, key: Column) -> DataFrame:
    """The key as doc_id, the text, and the whole row apart, so that no column of it meets one of an operator."""
    return docs.select(key.alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))


def _own_key() -> Column:
    """What tells a document from others: its id and text. Either may be NULL, and ids may repeat."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_scores(_with_rows(docs, F.col("doc_id")), model).where("toxicity < 0.5").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across different texts; n_chars follows the text."""
    rest = line_templates.without_recurring_lines(_with_rows(docs, F.col("doc_id")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return rest.select(*[new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, or any if none has one."""
    keyed = docs.select(_own_key().alias("doc_id"), F.col("doc_id").alias("id"), "text")
    groups = simhash.near_duplicates(keyed, shingle=4, most=4).select("doc_id", "component_id").distinct()
    first = groups.join(keyed.select("doc_id", "id").distinct(), "doc_id").groupBy("component_id").agg(
        F.min_by("doc_id", F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first")
    )
    rows = docs.withColumn("__key", _own_key())
    return rows.join(first.select(F.col("first").alias("__key")), "__key", "left_semi").dropDuplicates(["__key", "doc_id"]).drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; each text is judged by itself, whatever its doc_id."""
    key = F.sha2("text", 256)
    leaks = decontamination.contaminated(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(leaks, "__key", "left_anti").drop("__key")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    return packing.pack(docs, vocabulary(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; every stage's table stays in a new folder of the shared one."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
