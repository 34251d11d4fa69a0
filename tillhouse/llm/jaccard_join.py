"""Jaccard similarity self-join on word shingles, using MinHash LSH banding and exact verification.

1. Exact duplicates are counted and reduced to one representative.
2. Band hashes are shuffled. A bucket with two or more texts is identified by its minimum row hash, the `leader`.
3. Buckets with related leaders form a `neighbourhood`, so a text is shuffled about once rather than once per band.
4. Each text in an oversized neighbourhood is compared with its most representative text, the `centre`. Those close
   to it form a *canopy* (the `circle` column). By the triangle inequality, two texts within half the maximum Jaccard
   distance of the centre are guaranteed to match. If only clusters are needed, matching the centre is enough. Pairs
   within a canopy are never compared.
5. Each neighbourhood is split into blocks of bounded size. Each pair of blocks forms a `tile`, unless both belong to
   the largest canopy. Within a tile, candidate pairs are verified on their full shingle sets. A pair is assigned to
   the neighbourhood of its first matching band.
6. Each tile emits per-text match counts and a spanning forest instead of the matching pairs.

Bucket sizes are not capped. A group of n distinct near duplicates, k of them outside its canopy, costs n comparisons
with the centre and about k * n matrix cells, distributed over many tasks; everything else is linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    run_offsets,
)
from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.documents import (
    ID_EXPR,
    KEY,
    ROW_HASH_EXPR,
    unpack_documents,
    pack_documents,
)
from tillhouse.llm.minhash import (
    Banding,
    compute_band_hashes,
    build_shingle_sets,
    paired_jaccard,
    jaccard_matrix,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize

# Approximate maximum bytes of text per block. A block with a single longer text may exceed it.
BLOCK_BYTES = 2 << 20

_DOC_KEY_EXPR = f"struct({ID_EXPR}, {ROW_HASH_EXPR}) AS doc"
_DOC_KEY_TYPE = "STRUCT<id: BIGINT, row: BIGINT>"


def _compute_signatures(docs: DataFrame, size: int, banding: Banding) -> DataFrame:
    def hash_bands(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes = compute_band_hashes(batch["text"], size, banding)
        yield [
            *batch.columns[:-1],
            to_list_array(hashes.ravel(), np.arange(len(batch) + 1) * banding.bands),
        ]

    keyed_docs = docs.selectExpr(
        "CAST(doc_id AS BIGINT)",
        _DOC_KEY_EXPR,
        "unhex(left(sha2(coalesce(text, ''), 256), 32)) AS digest",
        "coalesce(octet_length(text), 0) AS bytes",
        "text",
    )
    schema = f"doc_id BIGINT, doc {_DOC_KEY_TYPE}, digest BINARY, bytes INT, buckets ARRAY<BIGINT>"
    return map_slices(keyed_docs, hash_bands, schema)


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return texts that share an LSH bucket, with the `band`, `leader` and `neighbourhood` of each shared bucket.

    `company` is the total size of a text's shared buckets. It is highest for the original of a set of edited copies.
    """
    members = texts.selectExpr("doc.row", "posexplode(buckets) AS (band, bucket)")
    buckets = aggregate(
        members, ["bucket"], leader="min(row)", members="count(*)"
    ).filter("members > 1")
    collisions = materialize(
        members.join(materialize(buckets), "bucket").drop("bucket")
    )
    neighbourhoods = materialize(
        aggregate(collisions, ["row"], neighbourhood="min(leader)").withColumnRenamed(
            "row", "leader"
        )
    )
    assignments = collisions.join(neighbourhoods, "leader")
    buckets_by_row = aggregate(
        assignments,
        ["row"],
        shared="collect_list(struct(band, leader, neighbourhood))",
        company="sum(members)",
    )
    return (
        texts.selectExpr("doc.row", "doc", "copies", "bytes")
        .join(buckets_by_row, "row")
        .drop("row")
    )


def _block_count_expr(texts: str, total_bytes: str, block_texts: int) -> str:
    return f"least({texts}, ceil(greatest(({texts}) / {block_texts}, ({total_bytes}) / {BLOCK_BYTES})))"


def _build_canopies(
    docs: DataFrame, members: DataFrame, size: int, closeness: float, block_texts: int
) -> DataFrame:
    """Return each `doc`, its `copies` and its largest oversized neighbourhood's `centre`, if similar enough to it."""

    def filter_by_similarity(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_similar = (
            paired_jaccard(batch["text"], batch["centre_text"], size) >= closeness
        )
        yield batch.select(["doc", "copies", "centre"]).filter(is_similar).columns

    neighbourhoods = aggregate(
        members,
        ["neighbourhood"],
        texts="count(*)",
        total="sum(bytes)",
        centre="max(struct(company, doc)).doc",
    )
    neighbourhoods = materialize(
        neighbourhoods.filter(f"{_block_count_expr('texts', 'total', block_texts)} > 1")
    )
    candidates = members.join(neighbourhoods, "neighbourhood")
    assignments = materialize(
        aggregate(
            candidates, ["doc", "copies"], centre="max(struct(texts, centre)).centre"
        )
    )
    texts = docs.selectExpr(_DOC_KEY_EXPR, "coalesce(text, '') AS text")
    centres = materialize(
        texts.toDF("centre", "centre_text")
        .join(neighbourhoods, "centre", "semi")
        .distinct()
    )
    pairs = texts.join(assignments, "doc").join(centres, "centre")
    return map_slices(
        pairs,
        filter_by_similarity,
        f"doc {_DOC_KEY_TYPE}, copies BIGINT, centre {_DOC_KEY_TYPE}",
    ).distinct()


def _infer_canopy_links(canopies: DataFrame) -> DataFrame:
    """Infer the output of `_verified` for pairs within a canopy, without comparing them."""
    totals = materialize(aggregate(canopies, ["centre"], total="sum(copies)"))
    return canopies.join(totals, "centre").selectExpr(
        "doc", "total - copies AS links", "centre AS root"
    )


def _assign_blocks(
    members: DataFrame, canopies: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each member a `block`. The last `closed` blocks hold the largest canopy, and the first `open` the rest."""
    with_canopy = members.join(
        canopies.selectExpr("doc", "centre.row AS circle"), "doc", "left"
    )
    by_canopy = aggregate(
        with_canopy, ["neighbourhood", "circle"], texts="count(*)", total="sum(bytes)"
    )
    largest_expr = "max(IF(circle IS NULL, struct(0L AS texts, 0L AS total, circle), struct(texts, total, circle)))"
    sizes = aggregate(
        by_canopy,
        ["neighbourhood"],
        texts="sum(texts)",
        total="sum(total)",
        core=largest_expr,
    ).selectExpr(
        "neighbourhood",
        "core.circle AS largest_circle",
        f"{_block_count_expr('texts - core.texts', 'total - core.total', block_texts)} AS open",
        f"{_block_count_expr('core.texts', 'core.total', block_texts)} AS closed",
    )
    block_expr = "IF(circle = largest_circle, open + pmod(xxhash64(doc), closed), pmod(xxhash64(doc), open))"
    return with_canopy.join(
        materialize(sizes.filter("open > 0")), "neighbourhood"
    ).selectExpr("*", f"{block_expr} AS block")


def _replicate_to_tiles(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each candidate and its text to each of its tiles, flagged as left side, right side or both."""
    with_text = (
        docs.selectExpr(_DOC_KEY_EXPR, "text")
        .join(assignments, "doc")
        .dropDuplicates(["doc", "neighbourhood"])
    )
    exploded = with_text.selectExpr(
        "*", "explode(sequence(0, IF(block < open, open + closed, open) - 1)) AS other"
    )
    # Tile ids are consecutive within a neighbourhood, so tiles are distributed round-robin across tasks.
    max_block = "greatest(block, other)"
    triangle_size = "least(greatest(block, other), open)"
    tile_offset = f"{triangle_size} * ({triangle_size} + 1) div 2 + ({max_block} - {triangle_size}) * open + least(block, other)"
    return exploded.selectExpr(
        f"shiftrightunsigned(xxhash64(neighbourhood), 2) + {tile_offset} AS tile",
        "block <= other AS on_left",
        "block >= other AS on_right",
        "coalesce(circle, xxhash64(doc)) AS circle",
        *("doc", "copies", "neighbourhood", "shared", "text"),
    )


def _build_bucket_tables(
    batch: pa.RecordBatch, bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two text-by-band arrays: the bucket id, and whether that bucket is in the tile's neighbourhood."""
    shared_buckets, offsets = flatten_lists(batch["shared"])
    text_ids = offsets_to_segment_ids(offsets)
    band, leader, neighbourhood = (
        values.to_numpy() for values in shared_buckets.flatten()
    )
    bucket_ids = np.repeat(np.arange(len(batch))[:, None], bands, axis=1)
    bucket_ids[text_ids, band] = leader
    is_local = np.zeros(bucket_ids.shape, bool)
    is_local[text_ids, band] = (
        neighbourhood == batch["neighbourhood"].to_numpy()[text_ids]
    )
    return bucket_ids, is_local


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with the minimum node in its connected component, given edges from `a` to `b`."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verified(
    tiles: DataFrame, size: int, threshold: float, banding: Banding
) -> DataFrame:
    """Verify candidate pairs and return the match count (`links`) and component `root` per tile and matched `doc`."""

    def verify_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = build_shingle_sets(batch["text"], size)
        bucket_ids, is_local = _build_bucket_tables(batch, banding.bands)
        on_left, on_right, copies = (
            batch[name].to_numpy(False) for name in ("on_left", "on_right", "copies")
        )
        canopy_ids = batch["circle"].to_numpy()
        pairs = []
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            left = start + np.flatnonzero(on_left[start:end])
            right = start + np.flatnonzero(on_right[start:end])
            collisions = bucket_ids[left, None] == bucket_ids[right]
            is_candidate = collisions.any(axis=2) & np.take_along_axis(
                is_local[left], collisions.argmax(axis=2), axis=1
            )
            is_candidate &= ~on_right[left, None] | (left[:, None] < right)
            is_candidate &= canopy_ids[left, None] != canopy_ids[right]
            is_similar = (
                jaccard_matrix(
                    shingles, offsets[start : end + 1], left - start, right - start
                )
                >= threshold
            )
            rows, columns = np.nonzero(is_candidate & is_similar)
            pairs.append(np.stack((left[rows], right[columns])))
        a, b = np.concatenate(pairs, axis=1)
        degrees = (
            np.bincount(a, copies[b], len(batch))
            + np.bincount(b, copies[a], len(batch))
        ).astype(np.int64)
        matched = np.flatnonzero(degrees)
        yield [
            batch["doc"].take(matched),
            degrees[matched],
            batch["doc"].take(_find_component_roots(len(batch), a, b)[matched]),
        ]

    return map_slices(
        tiles,
        verify_tiles,
        f"doc {_DOC_KEY_TYPE}, links BIGINT, root {_DOC_KEY_TYPE}",
        together="tile",
    )


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    size: int,
    recall: float,
    block_texts: int,
    closeness: float,
) -> DataFrame:
    """Return each row's `doc_id`, key (`doc`), match count (`n_links`) and its cluster's first document (`head`).

    Texts with a similarity of at least `closeness` to the same centre are treated as matching each other.
    """
    banding = Banding.for_recall(threshold, recall)
    signatures = materialize(_compute_signatures(docs, size, banding))
    unique_texts = materialize(
        aggregate(
            signatures,
            ["digest"],
            doc="min(doc)",
            doc_id="min(doc_id)",
            copies="count(*)",
            bytes="first(bytes)",
            buckets="first(buckets)",
        )
    )
    members = materialize(_find_candidates(unique_texts)).selectExpr(
        "*", "explode(array_distinct(shared.neighbourhood)) AS neighbourhood"
    )
    canopies = materialize(_build_canopies(docs, members, size, closeness, block_texts))
    tiles = _replicate_to_tiles(docs, _assign_blocks(members, canopies, block_texts))
    matches = materialize(
        _verified(tiles, size, threshold, banding).union(_infer_canopy_links(canopies))
    )
    components = connected_components(
        matches.filter("doc <> root").select("doc", "root").distinct()
    )
    matched_docs = materialize(
        components.toDF("doc", "component")
        .join(aggregate(matches, ["doc"], links="sum(links)"), "doc", "left")
        .join(unique_texts.select("doc", "doc_id"), "doc")
    )
    representatives = materialize(
        aggregate(matched_docs, ["component"], head="min(struct(doc, doc_id))")
    )
    clusters = unique_texts.join(
        matched_docs.drop("doc_id").join(representatives, "component"), "doc", "left"
    ).selectExpr(
        "digest",
        "coalesce(head, struct(doc, doc_id)) AS head",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return signatures.select("digest", "doc_id", "doc").join(
        materialize(clusters), "digest"
    )


def find_similarity_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    size: int = 5,
    recall: float = 0.9999,
    block_texts: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`, the number of other rows with similarity >= `threshold`.

    A cluster is a connected component of matching rows. Its `class_id` is their minimum `doc_id`, or null if all are
    null. Similarity is the Jaccard similarity of `size`-word shingle sets. There are no false positives. A pair
    exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.

    A text with fewer than `size` words is one shingle, so all texts without words, including null, match each other.
    Duplicate rows count as matches. Empty input gives empty output, and other columns are ignored. `block_texts`
    limits the number of texts per block and never affects the result.
    """
    clusters = _cluster_documents(
        docs, threshold, size, recall, block_texts, closeness=(1 + threshold) / 2
    )
    return clusters.selectExpr("doc_id", "head.doc_id AS class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    size: int = 5,
    recall: float = 0.9999,
    block_texts: int = 256,
) -> DataFrame:
    """Keep the full row with the lowest `doc_id` (nulls last) in each cluster from `find_similarity_clusters`."""
    clusters = _cluster_documents(
        docs, threshold, size, recall, block_texts, closeness=threshold
    )
    representatives = clusters.filter("doc = head.doc").select("doc.*")
    return unpack_documents(
        pack_documents(docs).join(representatives, KEY, "semi").dropDuplicates(KEY)
    )
