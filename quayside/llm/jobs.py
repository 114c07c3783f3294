"""Named jobs over a folder of corpus tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings`` and
``conversations``, and returns a DataFrame over a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    decontaminate,
    fingerprints,
    language,
    near_duplicates,
    quality,
    top_k,
    toxicity,
    url_filter,
    whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document belongs to the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def tokenizer() -> bpe.BytePairTokenizer:
    """The lower-casing BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.BytePairTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    encoder = tokenizer()
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe.encode(encoder).alias("ids"))
    return encoded.withColumn("decoded", bpe.decode(encoder)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, with its probability and whether it is sure enough to be accepted."""
    documents = table(spark, data_dir, "documents")
    model = language.fit_language(documents, documents.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), language.predict_language(model).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability in every toxicity category, and whether it counts as toxic."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model).alias("p"))
    names = {c: f"{c}_score" for c in reversed(model.categories)}
    return scored.select("doc_id", "held_out", *[F.col(f"p.{c}").alias(n) for c, n in names.items()], (F.col("p.toxic") >= toxicity.THRESHOLD).alias("toxic"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(spark, table(spark, data_dir, "documents")).drop("text_key", "component")


def group_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal digits, and the smallest id of its group of near copies."""
    groups = fingerprints.fingerprint_groups(spark, table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and else by its words."""
    allow, block = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
    return url_filter.judge_urls(table(spark, data_dir, "pages"), allow, block)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by integer inner product."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").alias("id"), top_k.whole_numbers("embedding").alias("vector"))
    best = top_k.exact_top_k(spark, vectors, vectors.where(F.col("id") % 50 == 0), k=5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four whitened components of all distinct ones.

    ``deviation`` is null where it is beyond a long.
    """
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").alias("id"), top_k.whole_numbers("embedding").alias("vector"))
    return whitening.whiten(spark, vectors).withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")
