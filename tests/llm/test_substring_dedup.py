"""Test suffix sorting against a naive string sort, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_sort import HASH_BASES, sort_suffixes


def brute_force_dedup(texts, min_length):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(docs, min_length, **options):
    rows = remove_duplicate_substrings(docs, min_length, **options).collect()
    assert len(rows) == docs.count()
    actual = [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes) for row in rows
    ]
    assert actual == list(brute_force_dedup([row.text for row in rows], min_length))
    return rows


def sort_all_suffixes(text, group_offsets, **options):
    starts = np.arange(len(text))
    return sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        np.array(group_offsets),
        **options,
    )


def test_sorts_suffixes_within_groups_and_computes_common_prefix_lengths():
    text = bytes(random.Random(1).choices(b"\0ab", k=300)) + b"ab" * 100
    group_offsets = [0, 1, 8, 9, 500]
    result = sort_all_suffixes(text, group_offsets)
    order = [
        start
        for group in pairwise(group_offsets)
        for start in sorted(range(*group), key=lambda start: text[start:])
    ]
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([0, *order])
    ]
    assert result.order.tolist() == order
    assert result.common.tolist() == [
        -1 if index in group_offsets else length
        for index, length in enumerate(lcp_lengths)
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    text = b"abbabaabbaababba" * 4
    with pytest.raises(ArithmeticError):
        sort_all_suffixes(text, [0, 64], bases=[1])
    result = sort_all_suffixes(text, [0, 64], bases=[1, HASH_BASES[0]])
    assert result.order.tolist() == sorted(range(64), key=lambda start: text[start:])


@pytest.mark.parametrize(("length", "bucket_size"), [(1, 1024), (9, 5), (16, 1024)])
def test_dedup_matches_brute_force_on_two_letter_alphabet(
    spark, many_partitions, length, bucket_size
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(40))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(documents(spark, rows), length, bucket_size=bucket_size)


def test_dedup_handles_edge_cases_and_repeats_at_length_threshold(
    spark, many_partitions
):
    passage = random_text("passage", 200)
    long_text = make_edge_case_rows()[4][1]
    rows = [
        (1, f"A{passage[:200]}A"),
        (2, f"B{passage[:200]}B"),
        (3, f"C{passage[300:499]}C"),
        (4, f"D{passage[300:499]}D"),
        (5, "z" * 200),
        (6, "y" * 201),
        (7, "head " + "ha " * 50_000 + "tail"),
        (8, long_text[65_400:65_700]),
        # Documents 9 and 10 would duplicate document 11 only if their texts were concatenated.
        (9, passage[600:750]),
        (10, passage[750:900]),
        (11, passage[600:900]),
    ]
    result = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows(), 1)), 200
    )
    assert preserves_conflicting_columns(result)
    assert {row.doc_id for row in result if row.removed_spans} == {
        1,
        2,
        6,
        7,
        8,
        9004,
        9005,
    }


def test_detects_frequent_passage_split_across_buckets(spark, many_partitions):
    passage = random_text("common", 45)
    rows = [
        (
            n,
            f"{random_text(n // 2, 12)} {passage[: 150 + n]} {random_text(-n - 1000, 12)}",
        )
        for n in range(120)
    ]
    assert_matches_brute_force(documents(spark, rows, 7), 200, bucket_size=8)


def test_texts_are_shuffled_once(spark, many_partitions, corpus_dir):
    result = jobs.removed_repeats(spark, corpus_dir)
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_dedup_job_matches_brute_force(spark, corpus_dir, corpus):
    def make_expected_row(doc, spans, kept_bytes):
        size = len((doc["text"] or "").encode())
        return (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )

    removals = brute_force_dedup([doc["text"] for doc in corpus], 200)
    expected = Counter(
        make_expected_row(doc, *removal) for doc, removal in zip(corpus, removals)
    )
    assert (
        Counter(map(tuple, jobs.removed_repeats(spark, corpus_dir).collect()))
        == expected
    )
