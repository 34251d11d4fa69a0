"""Tests for language identification on known mixtures of synthetic languages and on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, language_id

ALPHABETS = {"north": "aeknorstv", "south": "aeilmnopu", "east": "бвгдеикля"}


def generate_text(language, seed, n_words):
    return random_text(seed, n_words, ALPHABETS[language])


def make_training_df(spark):
    rows = [
        (language, generate_text(language, seed, 300))
        for language in ALPHABETS
        for seed in range(20)
    ]
    rows += [
        (None, random_text(1, 500)),
        ("silent", None),
        ("digits", "12 34"),
        rows[0],
    ]
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(make_training_df(spark))


def test_training_learns_languages_with_letters_regardless_of_partitioning(
    spark, model
):
    assert model.languages == ("east", "north", "south")
    retrained_model = language_id.train(make_training_df(spark).repartition(5))
    assert np.array_equal(retrained_model.log_probabilities, model.log_probabilities)


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"north": 1.0},
        {"south": 0.7, "north": 0.3},
        {"east": 0.5, "south": 0.3, "north": 0.2},
    ]
    texts = [
        " ".join(
            generate_text(language, "new", int(600 * share))
            for language, share in mix.items()
        )
        for mix in mixtures
    ]
    texts[0] += " " + generate_text("south", "stray", 1)
    rows = sorted(
        language_id.identify(documents(spark, list(enumerate(texts))), model).collect()
    )
    for row, mixture in zip(rows, mixtures, strict=True):
        assert row.languages == pytest.approx(mixture, abs=0.03)
        assert row.lang_pred == max(mixture, key=mixture.get)
        assert row.score == pytest.approx(max(mixture.values()), abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "12 + 3 = 15 🙂"), *make_edge_case_rows()])
    ).selectExpr("*", "'' AS score")
    rows = language_id.identify(docs, model).collect()
    assert len(rows) == docs.count() and preserves_conflicting_columns(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, {})


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language_id.train(make_training_df(spark).limit(0))
    assert (
        language_id.identify(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    rows = jobs.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    assert all(
        r.held_out
        == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        for r in rows
    )
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and labels[row.doc_id]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
