"""Trained classifiers: accuracy on documents kept out of training, and odd rows."""

from __future__ import annotations

import pytest

from contrail.llm import quality, toxicity
from contrail.llm.corpus import table


def confusion(scored, labels, column):
    rows = scored.where("held_out").join(labels.withColumnRenamed(column, "truth"), "doc_id").collect()
    return [[sum(r.truth == t and r.predicted == p for r in rows) for p in (0, 1)] for t in (0, 1)]


def test_quality_on_held_out_documents(spark, sf001):
    (bad_found, bad_missed), (good_lost, good_kept) = confusion(quality.quality_scores(spark, sf001), table(spark, sf001, "labels"), "quality")
    assert good_kept >= 0.97 * (good_kept + good_lost)
    assert bad_found >= 0.8 * (bad_found + bad_missed)


def test_toxicity_on_held_out_documents(spark, sf001):
    (clean_kept, clean_lost), (toxic_missed, toxic_found) = confusion(toxicity.toxicity_scores(spark, sf001), table(spark, sf001, "labels"), "toxic")
    assert clean_lost <= 0.02 * (clean_kept + clean_lost)
    assert toxic_found >= 0.75 * (toxic_found + toxic_missed)


# "grobbel" is an insult made up for the test.
@pytest.mark.parametrize("text", ["{}", '"{}"', "({})", "so-{}", "so\t{}!", "so\u00a0{}", "«{}»", "_{}_"])
def test_words_start_after_anything_but_letters_and_digits(spark, text):
    vocabulary = toxicity.Vocabulary(("grob",), ("grobbel",))
    assert vocabulary.counts(text.format("Grobbel")).tolist() == [1, 1]
    assert vocabulary.counts(text.format("Grobbels")).tolist() == [1, 0]
    assert vocabulary.counts(text.format("agrobbel")).tolist() == [0, 0]
    texts = spark.createDataFrame([(text.format("grobbel"), 1), ("calm words", 0)] * 5, "text string, toxic int")
    assert "grobbel" in toxicity.choose_vocabulary(texts).words


@pytest.mark.parametrize("rows", [[], [(4, 1, 0), (5, 0, 1), (None, 1, 1), (6, None, None)]])
def test_odd_rows_and_few_labels(spark, odd_docs, no_docs, rows):
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    for docs, count in ((odd_docs, 10), (no_docs, 0)):
        assert quality.keep_good(docs, labels).columns == docs.columns
        assert quality.score(docs, quality.train(docs, labels)).where("quality_score between 0 and 1").count() == count
        assert toxicity.score(docs, *toxicity.train(docs, labels)).where("toxic between 0 and 1").count() == count
