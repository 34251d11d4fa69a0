"""Test text signals against a Python reference, and the label model against known accuracies and held-out labels."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, quality, text_signals


def reference_quality_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
    }


def test_text_signals_match_reference_on_edge_cases(spark):
    eight_words = random_text(8, 8)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{eight_words} x {eight_words}",
        eight_words,
        "a\n\n \n \na\na \n#|",
        random_text(1, 500, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()], 1)
    ).selectExpr("*", "'' AS n_words")
    signals_df = text_signals.add_text_signals(docs)
    rows = quality.score_quality(
        signals_df, quality.fit_label_model(signals_df)
    ).collect()
    assert len(rows) == docs.count() and preserves_conflicting_columns(rows)
    assert all(
        reference_quality_counts(row.text).items() <= row.asDict().items()
        and 0 <= row.quality <= 1
        for row in rows
    )


def test_label_model_recovers_accuracies_without_labels_and_downweights_weak_rule(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.55]
    truth = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        f"v{n}": np.where(rng.random(len(truth)) < accuracy, truth, -truth)
        * (rng.random(len(truth)) < 0.8)
        for n, accuracy in enumerate(accuracies)
    }
    votes_df = spark.createDataFrame(pd.DataFrame(votes | {"truth": truth}))
    model = quality.fit_label_model(
        votes_df,
        [quality.LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in votes],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_junk] == pytest.approx(
        accuracies * 2, abs=0.025
    )
    accuracy_by_method = (
        quality.score_quality(votes_df, model)
        .selectExpr(
            "avg(int(kept = (truth > 0))) AS weighed",
            "avg(int((size(objections) = 0) = (truth > 0))) AS all_must_pass",
        )
        .first()
    )
    assert accuracy_by_method.weighed > 0.95 and accuracy_by_method.all_must_pass < 0.7


def test_quality_job_agrees_with_held_out_labels(spark, corpus_dir, corpus):
    verdicts = jobs.quality_verdicts(spark, corpus_dir)
    expected = Counter(
        (doc["doc_id"], *list(reference_quality_counts(doc["text"]).values())[:5])
        for doc in corpus
    )
    rows = verdicts.collect()
    assert Counter(row[:6] for row in rows) == expected
    assert all(
        row.base_failed
        == (row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = jobs.read_corpus_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    labeled_df = verdicts.where("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        labeled_df.selectExpr("label", "int(kept) AS kept")
        .groupBy("label")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
