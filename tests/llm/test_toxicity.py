"""Test the classifier chain on synthetic categories and held-out documents. The abusive words are invented."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, logistic, toxicity

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id BIGINT, insult INT, threat INT, toxic INT"


def make_labelled_rows(count):
    rng = random.Random(0)
    for doc_id in range(count):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        text = (
            random_text(doc_id, rng.randrange(5, 80))
            + insult * " Grimblewort!"
            + threat * " you/snarfle"
        )
        yield (doc_id, text), (doc_id, int(insult), int(threat), int(insult or threat))


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = map(list, zip(*make_labelled_rows(600)))
    labels += [
        (None, 1, 1, 1),
        (9000, 1, 1, 1),
        (9005, None, 0, None),
        (9006, 0, 0, 0),
        labels[0],
        (777, 1, 1, 1),
    ]
    docs = with_conflicting_columns(documents(spark, docs + make_edge_case_rows()))
    return toxicity.train(docs, spark.createDataFrame(labels, LABEL_SCHEMA), CATEGORIES)


def test_detects_each_category_even_at_end_of_long_text(spark, chain):
    texts = [
        random_text("new", 300_000),
        "what GRIMBLEWORT",
        "«snarfle»",
        random_text("long", 100_000) + " grimblewort",
    ]
    rows = sorted(
        toxicity.score(documents(spark, list(enumerate(texts))), chain).collect()
    )
    assert [[round(value) for value in row[2:]] for row in rows] == [
        [0, 0, 0],
        [1, 0, 1],
        [0, 1, 1],
        [1, 0, 1],
    ]


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.number_weights) for model in chain.values()] == [1, 2, 3]
    assert chain["toxic"].number_weights[1:].min() > 0.5


def test_chain_is_trained_on_out_of_fold_probabilities():
    # Each text appears four times with one random label, so a model can memorize its training rows but cannot generalize.
    groups = np.repeat(np.arange(100), 4)
    labels = (np.random.default_rng(0).random(100) < 0.3).astype(int)[groups]
    features = toxicity.featurize_texts(
        pa.array([random_text(int(group), 10) for group in groups])
    )
    in_sample_probs = logistic.fit(features, labels > 0).predict(features)
    leaky_model = logistic.fit(features.with_number(in_sample_probs), labels > 0)
    fitted_chain = toxicity.fit_chain(
        features, {"first": labels, "second": labels}, groups % 3
    )
    assert (
        leaky_model.number_weights[-1] > 3
        and fitted_chain["second"].number_weights[-1] < 1
    )


def test_edge_cases_are_not_flagged_and_blank_texts_score_zero(spark, chain):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", "'' AS toxic_probability"
    )
    rows = toxicity.score(docs, chain).collect()
    assert len(rows) == len(make_edge_case_rows(1)) and preserves_conflicting_columns(
        rows
    )
    assert all(row.toxic_probability < 0.5 for row in rows)
    assert all(
        (row.toxic_probability > 0) == bool((row.text or "").strip()) for row in rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0, None, 0)]])
def test_flags_nothing_without_positive_labels(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, random_text(2, 5000))])
    fitted_chain = toxicity.train(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), CATEGORIES
    )
    assert all(
        max(row[2:]) < 0.5 for row in toxicity.score(docs, fitted_chain).collect()
    )


def test_model_trained_on_capped_sample_generalizes_to_held_out_documents(
    spark, samples
):
    docs, labels = (
        jobs.read_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    fitted_chain = toxicity.train(
        docs, labels.filter("doc_id % 5 > 0"), ["toxic"], max_training_rows=3000
    )
    scored_df = toxicity.score(
        docs.join(labels.filter("doc_id % 5 = 0"), "doc_id"), fitted_chain
    )
    flags_df = scored_df.selectExpr("toxic", "int(toxic_probability >= 0.5) AS flag")
    flag_rates = dict(flags_df.groupBy("toxic").avg("flag").collect())
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01
