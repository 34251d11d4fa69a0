"""Quality filtering by weak supervision: labeling rules vote or abstain, and a label model weights their votes.

No ground-truth labels are needed. Rules are assumed conditionally independent given a document's true quality, so their
agreement reveals each rule's accuracy on good and on junk documents (Dawid and Skene, 1979). Both accuracies are
estimated by expectation-maximisation (EM). Unlike requiring all rules to pass, this gives no weak rule a veto.

Documents are counted by vote pattern, and there are at most 3 ** len(rules) patterns. Only those counts are collected
to the driver, and scoring is a native column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

MAX_RULES = 14
MAX_ITERATIONS = 200
# Smoothing prior for each rule: the assumed accuracy and its weight in pseudo-counts.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 2.0


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes junk if the SQL predicate `junk` holds, else good if `good` holds, and otherwise abstains."""

    name: str
    junk: str
    good: str

    def vote(self) -> Column:
        """Return the vote as a column: -1 for junk, 1 for good, 0 to abstain."""
        return expr(f"CASE WHEN {self.junk} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


# Rules for prose, defined on the columns added by `text_signals.add_text_signals`.
PROSE_RULES = (
    LabelingRule("length", "n_words < 20", "n_words >= 50"),
    LabelingRule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    LabelingRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters", "n_letter_words < 0.7 * n_words", "n_letter_words > 0.9 * n_words"
    ),
    LabelingRule(
        "capitals", "n_upper_words > 0.3 * n_words", "n_upper_words < 0.1 * n_words"
    ),
    LabelingRule(
        "exclamations",
        "n_exclaimed_words > 0.2 * n_words",
        "n_exclaimed_words < 0.02 * n_words",
    ),
    LabelingRule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    LabelingRule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    LabelingRule(
        "stutters", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabelingRule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.05 * n_words AND n_words >= 100",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines >= 5",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and each rule's accuracy on good and on junk documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good, and per-rule vote weights clipped to >= 0 for good and <= 0 for junk."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.maximum(good_weights, 0),
            np.minimum(junk_weights, 0),
        )


def _estimate_accuracy(
    doc_counts: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
) -> np.ndarray:
    return (doc_counts @ correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
        doc_counts @ (correct | incorrect) + PRIOR_VOTES
    )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[LabelingRule] = PROSE_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows. Empty input yields the prior accuracies."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    patterns = (
        signals_df.groupBy(*(rule.vote().alias(rule.name) for rule in rules))
        .count()
        .toArrow()
    )
    *votes, doc_counts = (
        column.to_numpy()
        for column in patterns.sort_by([(rule.name, "ascending") for rule in rules])
    )
    good_votes = np.transpose(votes) > 0
    junk_votes = np.transpose(votes) < 0

    # Initialise EM from "all rules must pass" to prevent label switching between the two classes.
    posterior = np.where(junk_votes.any(axis=1), 0.0, 1.0)
    for _ in range(MAX_ITERATIONS):
        good_counts = doc_counts * posterior
        junk_counts = doc_counts * (1 - posterior)
        good_share = (good_counts.sum() + 1) / (doc_counts.sum() + 2)
        model = LabelModel(
            rules,
            good_share,
            _estimate_accuracy(good_counts, good_votes, junk_votes),
            _estimate_accuracy(junk_counts, junk_votes, good_votes),
        )
        prior, good_weights, junk_weights = model.evidence()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + junk_votes @ junk_weights))
        )
        if np.allclose(previous, posterior, atol=1e-9):
            break
    return model


def score_quality(
    signals_df: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add `quality` (the posterior probability of being good), `kept` (`quality >= min_quality`) and `objections`.

    `objections` lists the rules that voted junk. A rule abstains when its columns are null, and a row on which all
    rules abstain gets the class prior. Duplicate rows get identical scores, empty input gives empty output, and
    existing columns with an output column's name are overwritten.
    """
    prior, good_weights, junk_weights = model.evidence()
    log_odds = lit(prior)
    for rule, good_weight, junk_weight in zip(
        model.rules, good_weights.tolist(), junk_weights.tolist()
    ):
        log_odds += (
            when(rule.vote() > 0, good_weight)
            .when(rule.vote() < 0, junk_weight)
            .otherwise(0.0)
        )
    failed_rules = array_compact(
        array(*(when(rule.vote() < 0, rule.name) for rule in model.rules))
    )
    scored = signals_df.withColumns(
        {"quality": 1 / (1 + exp(-log_odds)), "objections": failed_rules}
    )
    return scored.withColumn("kept", col("quality") >= min_quality)
