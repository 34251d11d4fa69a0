"""Tests for fingerprints: entropies and features against naive implementations, and similarity against text overlap."""

import base64
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    MIN_POPULARITY,
    WINDOW_BYTES,
    compare,
    window_entropies,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.compute_entropy_ranks(
        documents(spark, [(n, random_text(n, 300)) for n in range(30)])
    )


def compute_digests(spark, ranks, texts, partitions=3):
    rows = fingerprints.fingerprint(
        documents(spark, list(enumerate(texts)), partitions), ranks
    ).collect()
    return [row.fingerprint for row in sorted(rows)]


def compute_entropies(text):
    return window_entropies(np.frombuffer(text.encode(), np.uint8))


def test_sliding_entropies_match_per_window_computation():
    text = random_text(1, 60) + "-" * 40 + "".join(map(chr, range(33, 90)))
    window_counts = (
        Counter(text[start : start + WINDOW_BYTES]).values()
        for start in range(len(text) - WINDOW_BYTES + 1)
    )
    expected = [
        -1000
        * sum(
            c / WINDOW_BYTES * math.log(c / WINDOW_BYTES, WINDOW_BYTES) for c in counts
        )
        for counts in window_counts
    ]
    assert compute_entropies(text).tolist() == pytest.approx(expected, abs=0.51)


def test_entropies_are_ranked_by_corpus_frequency(ranks):
    counts = Counter(
        entropy
        for n in range(30)
        for entropy in compute_entropies(random_text(n, 300)).tolist()
    )
    assert sorted(counts, key=lambda entropy: ranks[entropy]) == sorted(
        counts, key=lambda e: (counts[e], e)
    )
    assert ranks[:101].min() > ranks[101:].max()


def test_bloom_filter_contains_popular_windows_and_long_text_uses_multiple_filters(
    spark, ranks
):
    text = random_text("short", 40)
    window_ranks = ranks[compute_entropies(text)].tolist()
    spans = (
        range(max(start, 0), min(start + WINDOW_BYTES, len(window_ranks)))
        for start in range(1 - WINDOW_BYTES, len(window_ranks))
    )
    popularity = Counter(min(span, key=window_ranks.__getitem__) for span in spans)
    features = [
        text[start : start + WINDOW_BYTES]
        for start, count in popularity.items()
        if count >= MIN_POPULARITY
    ]
    text_filter, filter_chain, *feature_filters = map(
        base64.b64decode,
        compute_digests(spark, ranks, [text, random_text("chain", 3000), *features]),
    )
    assert (
        np.bitwise_or.reduce(
            [np.frombuffer(bits, np.uint8) for bits in feature_filters]
        ).tobytes()
        == text_filter
    )
    assert len(filter_chain) % 256 == 0 and len(filter_chain) > 3 * 256


@pytest.mark.parametrize("words", [120, 4000])
def test_similarity_tracks_text_overlap(spark, ranks, words):
    text = random_text("text", words)
    other_text = random_text("other", words)
    spliced = [
        other_text[: len(text) * quarters // 4] + text[len(text) * quarters // 4 :]
        for quarters in range(5)
    ]
    digests = compute_digests(spark, ranks, spliced)
    scores = [compare(digests[0], digest) for digest in digests]
    assert (
        scores[0] == 1 and scores == sorted(scores, reverse=True) and scores[-1] < 0.08
    )
    assert scores == pytest.approx([1, 0.75, 0.5, 0.25, 0], abs=0.2)
    assert scores == pytest.approx([compare(digest, digests[0]) for digest in digests])


def test_fingerprints_are_independent_of_row_position(spark, ranks):
    long_text = random_text("long", 40_000)
    digests = compute_digests(
        spark,
        ranks,
        ["a", long_text, None, "b" * 23, long_text, "", "a", "b" * 500],
        partitions=1,
    )
    assert [digests.index(digest) for digest in digests] == [0, 1, 2, 3, 1, 2, 0, 7]


def test_handles_edge_case_rows_and_empty_input(spark, ranks):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", "0 AS fingerprint", "string(NULL) AS no"
    )
    comparison_columns = {"own": "fingerprint", "no": "no"}
    scores = {
        name: fingerprints.fingerprint_similarity("fingerprint", column)
        for name, column in comparison_columns.items()
    }
    rows = (
        fingerprints.fingerprint(docs, fingerprints.compute_entropy_ranks(docs))
        .withColumns(scores)
        .collect()
    )
    assert [(row.own, row.no) for row in rows] == [(1, None)] * len(
        make_edge_case_rows(1)
    ) and preserves_conflicting_columns(rows)
    assert (
        fingerprints.fingerprint(
            docs.limit(0), fingerprints.compute_entropy_ranks(docs.limit(0))
        ).collect()
        == []
    )
