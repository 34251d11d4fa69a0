"""Similarity digests from statistically improbable features (Roussev, "Data Fingerprinting with Similarity Digests").

Each sliding byte window is ranked by how rare its entropy is in the corpus. Windows that are locally the rarest often
enough are selected as features and inserted, in order, into a sequence of small Bloom filters. Similarity measures
how far the bit overlap between each filter and its best match in the other text exceeds that expected by chance.

Feature selection depends only on nearby bytes, so a passage has the same features regardless of its position.
Texts are never shuffled; only a 1,001-bin entropy histogram is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    mix64,
    sliding_argmin,
)
from tillhouse.llm.batches import Columns, annotate, map_slices
from tillhouse.operators.frames import aggregate

WINDOW_BYTES = 24
# A feature must be the rarest window in at least this many runs of `WINDOW_BYTES` consecutive windows.
MIN_POPULARITY = 8
# Entropy is scaled from 0 to this. Windows up to 10% of it are padding or separator lines, common to unrelated texts.
MAX_ENTROPY = 1000
# Each Bloom filter has 2**11 bits and holds up to `FEATURES_PER_FILTER` features, each of which sets five bits.
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Number of windows scanned at a time, regardless of text length.
_CHUNK_SIZE = 1 << 16
# Number of filters from each digest compared at a time.
_FILTERS_PER_BLOCK = 512
_NO_WINDOW = MAX_ENTROPY + 1
# Lookup table for the change in sum(c * log2(c)) when a byte's count c grows by one. Fixed-point keeps sums exact.
_FIXED_POINT_SCALE = 1 << 10
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.rint(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * MAX_ENTROPY * _FIXED_POINT_SCALE)
).astype(np.int32)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute each sliding window's entropy incrementally from the counts of the incoming and outgoing bytes."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_match
        matches_after[:-lag] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW_BYTES])
    return (
        MAX_ENTROPY
        - (
            np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
            + _FIXED_POINT_SCALE // 2
        )
        // _FIXED_POINT_SCALE
    )


def _scan_entropies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad each text to at least one window and return the bytes, text offsets and window entropy at each byte."""
    padded = [
        (text or b"").ljust(WINDOW_BYTES, b"\xff")
        for text in texts.cast(pa.binary()).to_numpy(False)
    ]
    data, offsets = flatten_bytes(pa.array(padded, pa.binary()))
    entropies = np.empty(len(data), np.int16)
    for chunk_start in range(0, len(data) - WINDOW_BYTES + 1, _CHUNK_SIZE):
        chunk_entropies = window_entropies(
            data[chunk_start : chunk_start + _CHUNK_SIZE + WINDOW_BYTES - 1]
        )
        entropies[chunk_start : chunk_start + len(chunk_entropies)] = chunk_entropies
    entropies[offsets[1:, None] - np.arange(1, WINDOW_BYTES)] = _NO_WINDOW
    return data, offsets, entropies


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy values by their frequency across all windows, rarest first. Very low entropies rank last.

    Fingerprints are only comparable if built with the same ranks, so save the ranks to fingerprint other corpora.
    """

    def count_entropies(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.bincount(_scan_entropies(batch["text"])[2])[:_NO_WINDOW]
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(
        docs.select("text"), count_entropies, "entropy BIGINT, windows BIGINT"
    )
    totals = aggregate(partial_counts, ["entropy"], windows="sum(windows)").toArrow()
    histogram = np.zeros(MAX_ENTROPY + 1)
    histogram[totals["entropy"].to_numpy()] = totals["windows"].to_numpy()
    histogram[: MAX_ENTROPY // 10 + 1] = np.inf
    return np.argsort(np.argsort(histogram, kind="stable"))


def _select_feature_windows(entropies: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return feature start offsets. Runs may extend past a text's ends, so its rarest window is always selected."""
    margin = WINDOW_BYTES - 1
    padded = np.pad(entropies, margin, constant_values=_NO_WINDOW)
    rank_lookup = np.append(ranks, _NO_WINDOW)
    selected = []
    for offset in range(0, len(entropies), _CHUNK_SIZE):
        argmins = sliding_argmin(
            rank_lookup.take(padded[offset : offset + _CHUNK_SIZE + 2 * margin]),
            WINDOW_BYTES,
        )
        runs = run_offsets(argmins)
        candidates = argmins[runs[:-1][np.diff(runs) >= MIN_POPULARITY]] - margin
        selected.append(
            offset + candidates[(candidates >= 0) & (candidates < _CHUNK_SIZE)]
        )
    starts = np.concatenate(selected)
    return starts[padded[starts + margin] != _NO_WINDOW]


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets, entropies = _scan_entropies(texts)
    starts = _select_feature_windows(entropies, ranks)
    hashes = np.zeros(len(starts), np.uint64)
    for word64 in sliding_window_view(data, WINDOW_BYTES)[starts].view("<u8").T:
        hashes = mix64(hashes + word64)
    text_ids = np.searchsorted(offsets, starts, "right") - 1

    feature_ids = (
        pa.array(hashes + mix64(text_ids.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_occurrences = run_offsets(np.maximum.accumulate(feature_ids))[:-1]
    hashes = hashes[first_occurrences]
    text_ids = text_ids[first_occurrences]
    feature_offsets = run_offsets(text_ids)
    filter_offsets = lengths_to_offsets(
        -(-np.diff(feature_offsets) // FEATURES_PER_FILTER)
    )
    filter_ids = (
        filter_offsets[text_ids]
        + (np.arange(len(text_ids)) - feature_offsets[text_ids]) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit] = True
    packed = np.packbits(bits, axis=1)
    return pa.array(
        [
            base64.b64encode(packed[start:end])
            for start, end in pairwise(filter_offsets)
        ],
        pa.string(),
    )


def fingerprint(
    docs: DataFrame, ranks: np.ndarray, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add Base64-encoded Bloom filters. `columns` maps input to output columns, by default `text` to `fingerprint`.

    Identical texts get identical fingerprints. Null text is treated as empty, and a text shorter than a window has
    one feature. A fingerprint is about 10% of the size of a long text, and at least 344 bytes. Empty input gives
    empty output, and existing output columns are replaced.
    """
    columns = columns or {"text": "fingerprint"}

    def digest_texts(*texts: pa.Array) -> Columns:
        encoded = pa.concat_arrays(texts).dictionary_encode(null_encoding="encode")
        digests = _compute_digests(encoded.dictionary, ranks).take(encoded.indices)
        return [
            digests.slice(i * len(column), len(column))
            for i, column in enumerate(texts)
        ]

    return annotate(
        docs,
        list(columns),
        digest_texts,
        ", ".join(f"{name} STRING" for name in columns.values()),
    )


def _decode_filter_blocks(digest: str) -> list[np.ndarray]:
    filters = np.frombuffer(base64.b64decode(digest), np.uint8).reshape(
        -1, FILTER_BITS // 8
    )
    return [
        filters[start : start + _FILTERS_PER_BLOCK]
        for start in range(0, len(filters), _FILTERS_PER_BLOCK)
    ]


def _correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = (
        np.unpackbits(filters, axis=1).astype(np.float64) for filters in (left, right)
    )
    a = left.sum(axis=1, keepdims=True)
    b = right.sum(axis=1)
    return (FILTER_BITS * left @ right.T - a * b) / np.sqrt(
        a * (FILTER_BITS - a) * b * (FILTER_BITS - b)
    )


def compare(first: str, second: str) -> float:
    """Return the similarity of two fingerprints: 1 if they are identical, and near 0 for unrelated texts.

    The overlap of two filters is normalised to the correlation of their bits. The score is the average of each
    filter's best match in the other fingerprint, weighted by its number of set bits.
    """
    left = _decode_filter_blocks(first)
    right = _decode_filter_blocks(second)
    left_scores, right_scores = (
        [np.zeros(len(block)) for block in blocks] for blocks in (left, right)
    )
    for (left_block, left_best), (right_block, right_best) in product(
        zip(left, left_scores), zip(right, right_scores)
    ):
        scores = _correlations(left_block, right_block)
        np.maximum(left_best, scores.max(axis=1), out=left_best)
        np.maximum(right_best, scores.max(axis=0), out=right_best)
    weights = np.bitwise_count(np.concatenate(left + right)).sum(axis=1)
    return float(weights @ np.concatenate(left_scores + right_scores) / weights.sum())


def fingerprint_similarity(first: str | Column, second: str | Column) -> Column:
    """Apply `compare` to two fingerprint columns, returning null if either is null."""

    @arrow_udf("double")
    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_numpy(False), right.to_numpy(False))
        return pa.array(
            [compare(a, b) if a and b else None for a, b in pairs], pa.float64()
        )

    return compare_fingerprints(first, second)
