"""Tests for the MinHash join, using a brute-force pairwise comparison as the reference."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jaccard_join, jobs
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from tillhouse.llm.minhash import Banding, compute_band_hashes, paired_jaccard


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows, threshold=0.8):
    shingle_sets = [grams(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        small, large = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        if (
            len(small) / len(large) >= threshold
            and len(small & large) / len(small | large) >= threshold
        ):
            degrees.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return Counter(
        (doc_id, cluster_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    )


@pytest.fixture(scope="module")
def rows():
    """Return near duplicates around the threshold, exact duplicates, a chain, a pair at exactly 0.8, and edge cases."""
    near_duplicates = [
        replace_random_words(random_text("crowd", 200), seed, seed % 5)
        for seed in range(90)
    ]
    words = random_text("chain", 400).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 240, 12)]
    at_threshold = [
        " ".join(random_text("limit", 104).split()[:count]) for count in (104, 84, 66)
    ]
    short_texts = ["two words", "two  words\n", "two other words"]
    texts = (
        near_duplicates
        + chain
        + at_threshold
        + short_texts
        + [random_text(n, 50) for n in range(20)]
    )
    return (
        list(enumerate(texts))
        + make_edge_case_rows()
        + [(9100, replace_random_words(make_edge_case_rows()[4][1], 1, 100))]
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9), (0.01, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall(threshold)
    )


def test_band_collision_rate_matches_theory():
    texts = [random_text(seed, 104) for seed in range(1500)]
    full, truncated = (
        pa.array([" ".join(text.split()[:count]) for text in texts])
        for count in (104, 84)
    )
    collisions = compute_band_hashes(full, 5, Banding(24, 5)) == compute_band_hashes(
        truncated, 5, Banding(24, 5)
    )
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.015)
    assert np.var(collisions.sum(axis=1)) == pytest.approx(
        24 * 0.8**5 * (1 - 0.8**5), rel=0.2
    )


@pytest.mark.parametrize("block_texts", [256, 7])
def test_clusters_and_degrees_match_brute_force(
    spark, many_partitions, rows, block_texts
):
    clusters_df = find_similarity_clusters(
        with_conflicting_columns(documents(spark, rows)), block_texts=block_texts
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)


def test_paired_jaccard_matches_set_computation(rows):
    texts = [text or "" for _, text in rows]
    paired_texts = [texts[index - index % 3] for index in range(len(texts))]
    expected = [
        len(grams(a) & grams(b)) / len(grams(a) | grams(b))
        for a, b in zip(texts, paired_texts)
    ]
    assert (
        paired_jaccard(pa.array(texts), pa.array(paired_texts), 5).tolist() == expected
    )


def test_dedup_keeps_lowest_id_of_each_brute_force_cluster(
    spark, many_partitions, rows
):
    indexed_rows = [(index, text) for index, (_, text) in enumerate(rows)]
    deduplicated = (
        drop_near_duplicates(
            documents(spark, indexed_rows + indexed_rows[:40]), block_texts=7
        )
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(indexed_rows)}
    )


@pytest.fixture
def texts_in_tiles(monkeypatch):
    """Record how many texts each join sends to tiles for pairwise comparison."""
    counts = []
    original_verified = jaccard_join._verified

    def record_text_count(tiles, *args):
        counts.append(tiles.count())
        return original_verified(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verified", record_text_count)
    return counts


def test_dense_cluster_degrees_are_computed_without_all_pairs_comparison(
    spark, texts_in_tiles
):
    original = random_text("template", 300)
    near_duplicates = [
        (seed, replace_random_words(original, seed, 1)) for seed in range(400)
    ]
    rows = [
        *near_duplicates,
        *near_duplicates[:50],
        (400, original),
        (400, original),
        (401, replace_random_words(original, 401, 6)),
    ]
    clusters_df = find_similarity_clusters(documents(spark, rows), block_texts=8)
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)
    assert 0 < texts_in_tiles[0] < 5 * len(near_duplicates)


def test_star_cluster_is_deduplicated_without_all_pairs_comparison(
    spark, texts_in_tiles
):
    original = random_text("template", 300)
    rows = [
        *((seed, replace_random_words(original, seed, 6)) for seed in range(400)),
        (400, original),
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(documents(spark, rows), block_texts=8).collect()
    ] == [0]
    assert texts_in_tiles[0] < len(rows)


def test_dedup_keeps_one_complete_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (None, text),
        (7, replace_random_words(text, 1, 1)),
        (5, text),
        (5, text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [(5, text), (8, None), (None, "alone")]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_job_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = jobs.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert Counter(
        map(tuple, jobs.near_duplicate_classes(spark, data_dir).collect())
    ) == brute_force_clusters(rows)
