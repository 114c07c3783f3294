"""The corpus pipeline's stages on documents with odd rows and with columns named as the operators name their own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.decontaminate import drop_contaminated
from quayside.llm.url_filter import judge_urls

EXTRA = ["_toxic", "_language", "_id", "_key", "_text", "_leak", "item"]


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up rows: no text, no id, and an id that a contaminated row has too.
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.length("text") > 60).first().text
    odd = [(None, None), (None, ""), (0, None), (-5, f"before {leak} after"), (-5, "another harmless text with the same number"), (None, f"{leak}"), (None, "a harmless text without a number")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    for n, name in enumerate(EXTRA):
        docs = docs.withColumn(name, F.lit(n))
    return folder, docs


@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES if s[0] != "tokenize"], ids=lambda s: s[0])
def test_stages_keep_foreign_columns(spark, corpus, stage):
    folder, docs = corpus
    kept = stage[1](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.select(*EXTRA).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(range(len(EXTRA)))]
    assert kept.count() > docs.count() / 2


def test_only_contaminated_rows_go(spark, corpus):
    folder, docs = corpus
    kept = drop_contaminated(docs.where("doc_id is null or doc_id = -5"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (-5, "another harmless text with the same number"), (0, ""), (0, ""), (0, "a harmless text without a number"),
    ]


def test_long_words_of_hosts_stay_whole(spark):
    page = "<p>Die Betriebswirtschaftslehre und mehr bets</p>"
    hosts = ["betriebswirtschaftslehre.example.com", *[f"plain{n}.net" for n in range(20)], "cheapbets.net"]
    frame = spark.createDataFrame([(i, f"http://{h}/a", page) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    assert {r.host for r in judge_urls(frame, [], []).where("verdict = 'block'").collect()} == {"cheapbets.net"}
