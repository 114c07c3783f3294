"""The corpus pipeline: stages that turn raw documents into training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again before the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, decontaminate, jobs, language, near_duplicates, toxicity
from quayside.session import shared_root


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain rejects; null and empty texts, and repeated rows, stay."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model)["toxic"] < toxicity.THRESHOLD)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined or unsure, and so those whose text is null or has no letter."""
    model = language.fit_language(docs, docs)
    return docs.where(language.predict_language(model)["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, which are at least 80% alike; texts without words all stay."""
    return near_duplicates.drop_near_duplicates(spark, docs, similarity=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, ready for training; none for null and empty texts."""
    ids = docs.select("doc_id", "lang", "source", bpe.encode(jobs.tokenizer()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each written to the shared folder before the next reads it."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
