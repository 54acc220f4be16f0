"""Language, quality and toxicity models on held-out rows, and on odd ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freshet.llm import languages, quality, toxicity
from freshet.llm.tables import documents, labels

ODD = [None, "", " ", "123 !?", "é" * 3000, "word " * 20_000, "中文 текст"]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark, root):
    found = languages.document_languages(spark, root).join(documents(spark, root).select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 3000 and right > 0.99


def test_languages_of_odd_texts(docs_of, clashing):
    learned = docs_of(["the cat sat on the mat", "der Hund und die Katze", None]).withColumn(
        "lang", F.element_at(F.array(F.lit("en"), F.lit("de"), F.lit("fr")), F.col("doc_id").cast("int") + 1))
    model = languages.fit_languages(learned)
    assert model.languages == ["de", "en"]
    found = clashing(docs_of([*ODD, "the mat", "die Katze"])).select(
        "doc_id", languages.identify_language(F.col("text"), model).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang_pred for r in found[:4]] == ["und"] * 4
    assert [r.x.lang_pred for r in found[-2:]] == ["en", "de"]
    assert all(0 <= r.x.score <= 1 for r in found)


def test_rare_scripts_leave_other_texts_alone(docs_of):
    rare = ["\U0001d4d0" * 24, "\U00010330" * 40, "ሀለሐ" * 20]
    texts = [(i, text) for i, text in enumerate(["the cat and the dog"] * 40 + ["der Hund und die Katze"] * 40 + rare)]
    learned = docs_of(texts).withColumn("lang", F.when(F.col("doc_id") < 40, "en").otherwise("de"))
    model = languages.fit_languages(learned)
    assert languages.np.isfinite(languages.np.log(model.probabilities)).all()
    found = docs_of([*rare, "the dog", "die Katze", "\u2764\ufe0f 1\ufe0f\u20e3"]).coalesce(1).select(
        "doc_id", languages.identify_language(F.col("text"), model).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang_pred for r in found[3:]] == ["en", "de", "und"]
    assert all(0 <= r.x.score <= 1 for r in found)


def test_a_model_of_no_language_knows_none(docs_of):
    model = languages.fit_languages(docs_of([]))
    found = docs_of(["text"]).select(languages.identify_language(F.col("text"), model).alias("x")).first()
    assert tuple(found.x) == ("und", 0.0)


def test_all_segmentations_are_summed():
    """With pieces " ", "a" and "aa", the word " aaa" has three segmentations."""
    table = languages.pieces(languages.default_vocabulary())
    probabilities = languages.np.zeros((table.count, 1))
    for _, size, _, found in table.arcs([b" ", b"a", b"aa"]):
        probabilities[found] = {1: 0.25, 2: 0.5}[size]
    total = languages.np.exp(languages.forward([b" aaa"], table, probabilities)[0, 0])
    assert total == pytest.approx(0.25 * (0.25 ** 3 + 2 * 0.25 * 0.5))


def test_quality_of_held_out_documents(spark, root):
    found = quality.document_quality(spark, root).join(labels(spark, root), "doc_id").where("held_out")
    good, bad = (found.where(F.col("quality") == q).agg(F.avg("predicted")).first()[0] for q in (1, 0))
    assert good > 0.98 and bad < 0.1


def test_quality_of_odd_texts_and_without_labels(spark, docs_of, clashing):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for learned in ([], ["some text"] * 5):
        model = quality.fit_on_labels(docs_of(learned), none)
        scores = [r[0] for r in clashing(docs_of(ODD)).select(quality.quality(F.col("text"), model)).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_null_and_repeated_texts_keep_their_share_of_the_sample(docs_of, monkeypatch):
    monkeypatch.setattr(quality, "fit_non_negative", lambda trusted, unlabelled, prior: unlabelled)
    texts = [None if i % 10 == 0 else "the same text" if i % 3 == 0 else f"text {'of words ' * (i % 50 + 2)}{i}"
             for i in range(4000)]
    docs = docs_of([*enumerate(texts), *[(None, "without an id")] * 500])
    sample = quality.fit_quality(docs.limit(0), docs, 0.5, unlabelled_texts=800)
    words = quality.np.expm1(sample[:, -1]).round()
    assert 700 < len(sample) < 900
    assert 0.07 < (words == 0).mean() < 0.13
    assert 0.25 < (words == 3).mean() < 0.35


def test_toxicity_of_documents_outside_the_sample(spark, root):
    docs, judged = documents(spark, root), labels(spark, root)
    apart = F.col("doc_id") % 4 == 0
    model = toxicity.fit_on_labels(docs.where(~apart), judged.where(~apart))
    found = docs.where(apart).join(judged, "doc_id").select(
        "toxic", toxicity.severity(F.col("text"), model)["grade"].alias("grade"))
    caught, accused = (found.where(F.col("toxic") == t).agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0]
                       for t in (1, 0))
    assert caught > 0.8 and accused < 0.01


def test_grades_are_learned_in_order(docs_of):
    # Made-up insults of growing severity among harmless words.
    texts, grades = [], []
    for i in range(300):
        grade = i % 3
        texts.append(f"some words {i} " + {0: "kind", 1: "fool", 2: "fool villain"}[grade])
        grades.append(grade)
    judged = docs_of(texts).withColumn("grade", F.col("doc_id") % 3)
    model = toxicity.fit_severity(judged)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = docs_of(["so kind", "a fool", "a fool, a villain"]).select(
        "doc_id", toxicity.severity(F.col("text"), model).alias("x")).orderBy("doc_id").collect()
    assert [r.x.grade for r in found] == [0, 1, 2]
    assert [r.x.expected_severity for r in found] == sorted(r.x.expected_severity for r in found)


def test_toxicity_of_odd_texts_and_without_labels(spark, docs_of, clashing):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit_on_labels(docs_of(ODD), none)
    found = clashing(docs_of(ODD)).select(toxicity.severity(F.col("text"), model).alias("x")).collect()
    assert [r.x.grade for r in found] == [0] * len(ODD)
