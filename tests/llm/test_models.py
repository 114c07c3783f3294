"""Held-out accuracy of the text models, and their results on odd rows."""

import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs, language, quality, toxicity

# Made-up texts for the test: nothing, blanks, no letters, one word, very long, unusual characters.
ODD = [None, "", " \n\t ", "12 345 !?", "word", "palabra " * 50_000, "\u0000� 漢字 🙂", "same", "same"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")


def test_quality_on_held_out_documents(spark, data_dir):
    labels = jobs.table(spark, data_dir, "labels")
    scored = jobs.score_quality(spark, data_dir).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_language_on_held_out_documents(spark, data_dir):
    documents = jobs.table(spark, data_dir, "documents").select("doc_id", "lang")
    scored = jobs.identify_language(spark, data_dir).join(documents, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.9


def test_odd_texts_have_defined_results(spark, data_dir, odd):
    documents, labels = jobs.table(spark, data_dir, "documents"), jobs.table(spark, data_dir, "labels")
    good = quality.quality_score(quality.fit_quality(documents, labels, 100))
    lang = language.predict_language(language.fit_language(documents, documents, 50))
    harm = toxicity.toxicity(toxicity.fit_toxicity(documents, labels, 100))
    rows = odd.select("doc_id", good.alias("good"), lang.alias("lang"), harm.alias("harm")).orderBy("doc_id").collect()
    assert len(rows) == len(ODD)
    assert all(0 <= r.good <= 1 for r in rows)
    assert rows[0].good == rows[1].good == rows[2].good
    assert [r.lang.lang == "und" for r in rows] == [True] * 4 + [False] * 5
    assert all(r.harm.toxic == 0 for r in rows[:3])
    assert rows[7][1:] == rows[8][1:]


def test_overall_toxicity_draws_on_the_other_categories(spark, data_dir):
    model = toxicity.fit_toxicity(jobs.table(spark, data_dir, "documents"), jobs.table(spark, data_dir, "labels"))
    assert model.links[:, model.categories.index("toxic")].any()


def test_toxicity_on_held_out_documents(spark, data_dir):
    labels = jobs.table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = jobs.score_toxicity(spark, data_dir).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("toxic").cast("int") == F.col("label")).cast("int"))).first()[0] > 0.9


def test_models_without_any_label(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int, lang string")
    assert odd.select(quality.quality_score(quality.fit_quality(odd, none)).alias("s")).where("s != 0.5").count() == 0
    assert odd.select(toxicity.toxicity(toxicity.fit_toxicity(odd, none)).alias("s")).count() == len(ODD)
    assert odd.select(language.predict_language(language.fit_language(odd, none)).alias("s")).where("s.lang != 'und'").count() == 0
