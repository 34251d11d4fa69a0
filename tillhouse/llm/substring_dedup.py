"""Exact substring deduplication: remove all long repeated substrings using a distributed sparse suffix array.

A *window* is a substring of the minimum length, and its *anchor* is its minimizer: the short substring with the lowest
hash. Equal windows have the same anchor at the same offset, so it is enough to sort the suffixes that start at anchors
occurring more than once. A *segment* is the range of text whose windows share one anchor.

Segments are shuffled by anchor and sorted twice with `suffix_sort`: forwards and backwards from the anchor. A window
that starts d bytes before its anchor is a duplicate if and only if another segment matches d bytes backwards and the
remaining bytes forwards. This is read from the longest common prefixes (LCP) of adjacent sorted suffixes.

To handle skew, frequent anchors are salted, which splits their segments into parts of bounded size. Each part emits its
distinct windows to a further pass, keyed by the whole window, which finds duplicates across parts. No task has to hold
all copies of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    sliding_argmin,
)
from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.documents import ROW_HASH_EXPR, unpack_documents, pack_documents
from tillhouse.llm.suffix_sort import PrefixHashes, sort_suffixes
from tillhouse.operators.frames import aggregate, evaluate_once
from tillhouse.storage.scratch import materialize

# Number of windows scanned per chunk, regardless of text length.
SCAN_CHUNK_SIZE = 1 << 16

# Each row is a pending segment, whose anchor is `lead` bytes into its `content`, or a duplicate span (null `content`).
_SEGMENT_SCHEMA = (
    "bucket BIGINT, id BIGINT, row BIGINT, start BIGINT, end BIGINT, lead BIGINT, part BIGINT, parts BIGINT, "
    "content BINARY"
)


@dataclass(frozen=True)
class _Segments:
    """Segments of a batch of texts as parallel arrays: text index, anchor hash, and byte offsets into the batch."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> _Segments:
        return _Segments(*(values[selection] for values in vars(self).values()))


def _scan_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[_Segments]:
    """Split texts into segments so that each window of a text belongs to exactly one segment."""
    anchor_length = max(length // 4, 1)
    boundaries = np.concatenate((offsets, offsets - length + 1))
    for chunk_start in range(0, len(data) - length + 1, SCAN_CHUNK_SIZE):
        hashes = PrefixHashes(
            data[chunk_start : chunk_start + SCAN_CHUNK_SIZE + length - 1]
        ).of_windows(anchor_length)
        anchors = sliding_argmin(hashes >> np.uint64(32), length - anchor_length + 1)
        splits = distinct(
            np.append(
                run_offsets(anchors) + chunk_start,
                boundaries[
                    (boundaries > chunk_start)
                    & (boundaries < chunk_start + len(anchors))
                ],
            )
        )
        text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        anchor = anchors[splits[:-1] - chunk_start]
        segments = _Segments(
            text_idx,
            hashes[anchor].view(np.int64),
            splits[:-1],
            anchor + chunk_start,
            splits[1:] + length - 1,
        )
        yield segments.take(segments.end <= offsets[text_idx + 1])


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    lengths, min_start = ends - starts, starts.min()
    max_length = lengths.max()
    rows = sliding_window_view(
        np.append(data[min_start : ends.max()], np.zeros(max_length, np.uint8)),
        max_length,
    )[starts - min_start]
    return to_binary_array(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _build_span_rows(
    ids: np.ndarray, row_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    nulls = pa.nulls(len(ids), pa.int64())
    return [
        row_hashes + starts,
        ids,
        row_hashes,
        starts,
        ends,
        nulls,
        nulls,
        nulls,
        pa.nulls(len(ids), pa.binary()),
    ]


def _count_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Count the occurrences of each anchor in each document."""

    def count_batch_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_hashes = batch["row"].to_numpy()
        for segments in _scan_segments(*flatten_bytes(batch["text"]), length):
            segments = segments.take(np.argsort(segments.key, kind="stable"))
            runs = distinct(
                np.append(run_offsets(segments.key), run_offsets(segments.text))
            )
            yield [
                segments.key[runs[:-1]],
                row_hashes[segments.text[runs[:-1]]],
                np.diff(runs),
            ]

    return map_slices(
        docs.selectExpr(ROW_HASH_EXPR, "text"),
        count_batch_anchors,
        "key BIGINT, row BIGINT, occurrences BIGINT",
    )


def _extract_segments(candidates: DataFrame, length: int) -> DataFrame:
    """Extract the segments around each document's `anchors`. Nearby duplicates, as in a long run, are shuffled once."""

    def extract_batch_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = flatten_bytes(batch["document"].field("text"))
        ids = batch["id"].to_numpy()
        row_hashes = batch["row"].to_numpy()
        anchors = batch["anchors"].flatten()
        keys, key_idx = np.unique(anchors.field("key").to_numpy(), return_index=True)
        parts_per_key = anchors.field("parts").to_numpy()[key_idx]
        for segments in _scan_segments(data, offsets, length):
            segments = segments.take(
                keys.take(np.searchsorted(keys, segments.key), mode="clip")
                == segments.key
            )
            if not len(segments.key):
                continue
            contents = _extract_substrings(
                data, segments.start, segments.end
            ).dictionary_encode()
            content_ids = contents.indices.to_numpy()
            _, first_idx, counts = np.unique(
                content_ids, return_index=True, return_counts=True
            )

            duplicates = segments.take(counts[content_ids] > 1)
            window_offsets = lengths_to_offsets(
                duplicates.end - duplicates.start - length + 1
            )[:-1]
            runs = distinct(
                np.append(
                    run_offsets(duplicates.start - window_offsets),
                    run_offsets(duplicates.text),
                )
            )
            text_idx = duplicates.text[runs[:-1]]
            starts = duplicates.start[runs[:-1]] - offsets[text_idx]
            ends = duplicates.end[runs[1:] - 1] - offsets[text_idx]
            yield _build_span_rows(ids[text_idx], row_hashes[text_idx], starts, ends)

            deduped = segments.take(first_idx)
            num_parts = parts_per_key[np.searchsorted(keys, deduped.key)]
            starts = deduped.start - offsets[deduped.text]
            ends = deduped.end - offsets[deduped.text]
            salt = (
                (row_hashes[deduped.text] + starts) * 0x5851F42D4C957F2D >> 24
            ) % num_parts
            span_columns = [ids[deduped.text], row_hashes[deduped.text], starts, ends]
            yield [
                deduped.key + salt,
                *span_columns,
                deduped.anchor - deduped.start,
                salt,
                num_parts,
                contents.dictionary,
            ]

    return map_slices(candidates, extract_batch_segments, _SEGMENT_SCHEMA)


def _group_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    bucket_offsets: np.ndarray,
    length: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distance before the anchor, the segments with a duplicate window there, and one per distinct window."""
    anchors = offsets[:-1] + anchor_offsets
    suffix_lengths = offsets[1:] - anchors
    forwards = sort_suffixes(data, anchors, suffix_lengths, bucket_offsets)
    backwards = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, bucket_offsets
    )
    for distance in range(anchor_offsets.max() + 1):
        segment_idx = np.flatnonzero(
            (anchor_offsets >= distance) & (suffix_lengths >= length - distance)
        )
        class_ids = (
            forwards.classes(length - distance) << 32 | backwards.classes(distance)
        )[segment_idx]
        order = np.argsort(class_ids)
        segment_idx = segment_idx[order]
        runs = run_offsets(class_ids[order])
        counts = np.diff(runs)
        yield distance, segment_idx[np.repeat(counts > 1, counts)], segment_idx[
            runs[:-1]
        ]


def _find_duplicate_spans(
    segments: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Run one pass that finds duplicate spans. Salted buckets also emit their distinct windows for the next pass."""

    def find_batch_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch.filter(batch["content"].is_null()).columns
        batch = batch.filter(batch["content"].is_valid())
        if not len(batch):
            return
        bucket, ids, row_hashes, start, end, anchor_offsets, salt, num_parts = (
            column.to_numpy() for column in batch.columns[:-1]
        )
        data, offsets = flatten_bytes(batch["content"])
        window_keys = (
            PrefixHashes(data).of_windows(length).view(np.int64)
            if num_parts.max() > 1
            else None
        )
        span_starts, span_ends = end.copy(), start.copy()
        for distance, duplicate_idx, distinct_idx in _group_duplicate_windows(
            data, offsets, anchor_offsets, run_offsets(bucket), length
        ):
            window_starts = start + anchor_offsets - distance
            span_starts[duplicate_idx] = window_starts[duplicate_idx]
            span_ends[duplicate_idx] = np.maximum(
                span_ends[duplicate_idx], window_starts[duplicate_idx] + length
            )
            if len(salted_idx := distinct_idx[num_parts[distinct_idx] > 1]):
                positions = offsets[salted_idx] + anchor_offsets[salted_idx] - distance
                next_salt = salt[salted_idx] // bucket_size
                next_num_parts = -(-num_parts[salted_idx] // bucket_size)
                span_columns = [
                    ids[salted_idx],
                    row_hashes[salted_idx],
                    window_starts[salted_idx],
                    window_starts[salted_idx] + length,
                ]
                windows = _extract_substrings(data, positions, positions + length)
                yield [
                    window_keys[positions] + next_salt,
                    *span_columns,
                    np.zeros_like(salted_idx),
                    next_salt,
                    next_num_parts,
                    windows,
                ]
        has_span = span_starts < span_ends
        yield _build_span_rows(
            ids[has_span],
            row_hashes[has_span],
            span_starts[has_span],
            span_ends[has_span],
        )

    return map_slices(segments, find_batch_spans, _SEGMENT_SCHEMA, together="bucket")


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and remove them. Sorting starts and ends separately reveals the gaps to keep."""
    doc_spans_expr = "coalesce(filter(spans, span -> span.id = id), array())"
    boundaries = docs_with_spans.selectExpr(
        "document",
        "CAST(coalesce(document.text, '') AS BINARY) AS bytes",
        f"array_prepend(sort_array({doc_spans_expr}.end), 0L) AS froms",
        f"array_append(sort_array({doc_spans_expr}.start), CAST(length(bytes) AS BIGINT)) AS untils",
        "filter(sequence(0, size(froms) - 1), n -> n IN (0, size(froms) - 1) OR froms[n] < untils[n]) AS gaps",
    )
    kept_chunks_expr = "transform(gaps, n -> CAST(substring(bytes, froms[n] + 1, untils[n] - froms[n]) AS STRING))"
    merged_spans_expr = "transform(slice(gaps, 2, size(gaps)), (n, k) -> struct(untils[gaps[k]] AS start, froms[n] AS end))"
    return unpack_documents(
        evaluate_once(boundaries),
        removed_spans=merged_spans_expr,
        kept_bytes=f"IF(size(gaps) = 1, bytes, CAST(array_join({kept_chunks_expr}, '') AS BINARY))",
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, bucket_size: int = 1024
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes`, the UTF-8 text without duplicate substrings of `min_length` bytes or more.

    A substring is a duplicate if it also starts at any other position, in the same row or another, overlaps included.
    Every occurrence is removed, including the first, and matches never cross document boundaries. Spans are the
    maximal removed byte ranges, `[start, end)`. They may split a multi-byte character, so `kept_bytes` is binary. Null
    text is treated as empty. Each input row gives one output row regardless of `doc_id`, identical rows count as
    duplicates of each other, and empty input gives empty output. Other columns are preserved, unless they have an
    output column's name.

    `bucket_size` is the approximate number of segments sorted together. It does not affect the result.
    """
    if min_length < 1 or bucket_size < 2:
        raise ValueError("min_length must be at least 1, and bucket_size at least 2.")
    anchors = materialize(_count_anchors(docs, min_length))
    counts = aggregate(anchors, ["key"], occurrences="sum(occurrences)").filter(
        "occurrences > 1"
    )
    duplicate_anchors = materialize(
        counts.selectExpr("key", f"(occurrences - 1) div {bucket_size} + 1 AS parts")
    )
    anchors_by_row = aggregate(
        anchors.join(duplicate_anchors, "key"),
        ["row"],
        anchors="collect_set(struct(key, parts))",
    )

    # Both joins use the same columns and join key, so Spark shuffles the texts once and reuses the exchange.
    keyed_docs = pack_documents(docs)
    segments = _find_duplicate_spans(
        _extract_segments(keyed_docs.join(anchors_by_row, "row"), min_length),
        min_length,
        bucket_size,
    )
    max_parts = duplicate_anchors.selectExpr("max(parts)").first()[0] or 1
    while max_parts > 1:
        segments = _find_duplicate_spans(segments, min_length, bucket_size)
        max_parts = -(-max_parts // bucket_size)
    spans = aggregate(segments, ["row"], spans="collect_set(struct(id, start, end))")
    return _remove_spans(keyed_docs.join(spans, "row", "left"))
