"""Exact clustering of texts by edit distance, without an all-pairs comparison.

If two texts are at most k edits apart, then of any k + 1 disjoint segments of the shorter, one appears unchanged
at nearly the same offset in the longer (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each text is therefore indexed
by its k + 1 rarest segments, and is compared only with texts that contain one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import aggregate, with_group_totals
from tillhouse.storage.scratch import materialize

CLUSTER_SIZE = 64

# Each text is split into (k + 1) * factor segments. Finer segmentations can avoid words that many texts share.
SEGMENTATION_FACTORS = (1, 2, 4)

# N-gram size of each bitmask. One edit changes at most n n-grams, so it clears at most n bits.
MASK_NGRAM_SIZES = {"letters": 1, "pairs": 2, "pairs_again": 2}


def _signature_expr(offset: str) -> str:
    return f"xxhash64(block, length, start, width, substr(text, {offset} + 1, width)) AS signature"


def _build_segment_index(texts: DataFrame, max_edits: int) -> DataFrame:
    """Index each text by the `max_edits + 1` rarest segments of its most selective segmentation."""
    num_segments = max_edits + 1
    segment_counts = ", ".join(
        str(num_segments * factor) for factor in SEGMENTATION_FACTORS
    )
    segments = (
        texts.selectExpr(
            "*", "length(text) AS length", f"explode(array({segment_counts})) AS cut"
        )
        .selectExpr("*", "explode(sequence(0L, cut - 1)) AS place")
        .selectExpr(
            "*",
            "int(place * length div cut) AS start",
            "int((place + 1) * length div cut) - start AS width",
        )
        .selectExpr(
            "id", "block", "length", "cut", "start", "width", _signature_expr("start")
        )
    )
    rarest_segments = aggregate(
        with_group_totals(segments, ["signature"], uses="count(*)"),
        ["id", "block", "length", "cut"],
        pieces=f"slice(sort_array(collect_list(struct(uses, start, width, signature))), 1, {num_segments})",
    )
    total_frequency = "aggregate(pieces, 0L, (total, piece) -> total + piece.uses)"
    best_segments = aggregate(
        rarest_segments,
        ["id", "block", "length"],
        pieces=f"min_by(pieces, struct({total_frequency}, cut))",
    )
    return best_segments.selectExpr("id", "block", "length", "inline(pieces)")


def _generate_probes(
    texts: DataFrame, segment_index: DataFrame, max_edits: int
) -> DataFrame:
    """Generate each text's lookup signatures for finding texts of equal or shorter length within `max_edits`."""
    max_shift = f"({max_edits} - longer_by) div 2"
    segment_positions = (
        segment_index.select("block", "length", "start", "width")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS longer_by")
        .selectExpr("*", "length + longer_by AS own_length")
    )
    return (
        texts.selectExpr("*", "length(text) AS own_length")
        .join(segment_positions, ["block", "own_length"])
        .selectExpr(
            "*",
            f"explode(sequence(start - {max_shift}, start + longer_by + {max_shift})) AS own_start",
        )
        .filter("own_start BETWEEN 0 AND own_length - width")
        .selectExpr("id", _signature_expr("own_start"))
    )


def _ngram_mask_expr(text_col: str, ngram_size: int, seed: int) -> str:
    """Return SQL for a bitmask in which each n-gram of the text sets one bit."""
    bit = f"shiftleft(1L, hash({seed}, substr({text_col}, place, {ngram_size})))"
    positions = f"filter(sequence(0, length({text_col})), place -> place BETWEEN 1 AND length({text_col}) - {ngram_size - 1})"
    return f"aggregate({positions}, 0L, (mask, place) -> mask | {bit})"


def _text_with_masks_expr(text_col: str) -> str:
    """Return SQL for a struct of the text and one bitmask per entry in `MASK_NGRAM_SIZES`."""
    masks = (
        f"{_ngram_mask_expr(text_col, ngram_size, seed)} AS {name}"
        for seed, (name, ngram_size) in enumerate(MASK_NGRAM_SIZES.items())
    )
    return f"struct({text_col} AS text, {', '.join(masks)})"


def _within_edit_distance_expr(left: str, right: str, max_edits: int) -> str:
    """Return SQL that tests if two texts are within `max_edits`. Bitmasks prune most pairs before Levenshtein runs."""
    mask_filters = (
        f"bit_count({a}.{name} & ~{b}.{name}) <= {ngram_size * max_edits}"
        for name, ngram_size in MASK_NGRAM_SIZES.items()
        for a, b in ((left, right), (right, left))
    )
    return f"({' AND '.join(mask_filters)} AND levenshtein({left}.text, {right}.text, {max_edits}) >= 0)"


def _precluster_texts(
    texts: DataFrame, segment_index: DataFrame, max_edits: int, cluster_size: int
) -> DataFrame:
    """Assign each text an initial cluster id (`crowd`) by matching it against one sample text per frequent segment.

    Thousands of misspellings of one text are all similar to each other. Linking them to a few samples clusters them
    at linear cost, and texts in the same cluster need no further comparison.
    """
    samples = aggregate(
        segment_index, ["signature"], uses="count(*)", sample_id="min(id)"
    ).filter(f"uses > {cluster_size}")
    samples = samples.join(
        texts.selectExpr("id AS sample_id", "spelling AS sample"), "sample_id"
    )
    candidate_pairs = (
        segment_index.select("signature", "id")
        .join(samples, "signature")
        .join(texts, "id")
    )
    edges = candidate_pairs.filter(
        _within_edit_distance_expr("spelling", "sample", max_edits)
    ).select("id", "sample_id")
    clusters = connected_components(edges).toDF("id", "crowd")
    return texts.join(clusters, "id", "left").selectExpr(
        "id", "spelling", "coalesce(crowd, id) AS crowd"
    )


def _find_candidate_clusters(
    probes: DataFrame, clusters: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Join each probe to the other clusters that share its signature, salting skewed signatures.

    Most clusters have only one text per signature. That text is compared immediately, so its false positives are
    never shuffled.
    """
    single_cluster = "IF(count(*) = 1, first(other_crowd), NULL)"
    salt_buckets = materialize(
        aggregate(
            clusters,
            ["signature"],
            lanes=f"ceil(count(*) / {bucket_size})",
            only_crowd=single_cluster,
        )
    )
    salted_clusters = clusters.join(salt_buckets, "signature").selectExpr(
        *clusters.columns, "pmod(xxhash64(other_crowd), lanes) AS lane"
    )
    return (
        probes.join(salt_buckets, "signature")
        .filter("NOT crowd <=> only_crowd")
        .selectExpr(
            "signature", "crowd", "spelling", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        .join(salted_clusters, ["signature", "lane"])
        .filter(
            f"crowd <> other_crowd AND (sole IS NULL OR {_within_edit_distance_expr('spelling', 'sole', max_edits)})"
        )
    )


def _find_cluster_edges(
    texts: DataFrame,
    segment_index: DataFrame,
    probes: DataFrame,
    max_edits: int,
    share: int,
) -> DataFrame:
    """Find pairs of clusters linked by similar texts. Each salted join key holds about `share` clusters or texts."""
    cluster_keys = ["signature", "other_crowd"]
    members = segment_index.join(texts, "id").selectExpr(
        "signature", "crowd AS other_crowd", "spelling AS other"
    )
    clusters = materialize(
        aggregate(
            members,
            cluster_keys,
            sole="IF(count(*) = 1, first(other), NULL)",
            parts=f"ceil(count(*) / {share})",
        )
    )
    salted_members = members.join(clusters, cluster_keys).selectExpr(
        *members.columns, "pmod(xxhash64(other.text), parts) AS part"
    )
    return (
        _find_candidate_clusters(probes.join(texts, "id"), clusters, max_edits, share)
        .selectExpr(
            *cluster_keys,
            "crowd",
            "spelling",
            "explode(sequence(0L, parts - 1)) AS part",
        )
        .join(salted_members, [*cluster_keys, "part"])
        .filter(_within_edit_distance_expr("spelling", "other", max_edits))
        .select("crowd", "other_crowd")
        .distinct()
    )


def group_similar_texts(
    texts: DataFrame, max_edits: int, cluster_size: int = CLUSTER_SIZE
) -> DataFrame:
    """Assign a `group` id to each distinct `block` and `text`.

    Two texts in the same block are linked if they differ by at most `max_edits` insertions, deletions or
    substitutions. Groups are the connected components of these links. `cluster_size` affects only performance.
    """
    distinct_texts = texts.select("block", "text").distinct()
    texts = materialize(
        distinct_texts.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"{_text_with_masks_expr('text')} AS spelling",
        )
    )
    segment_index = materialize(_build_segment_index(texts, max_edits))
    preclustered = materialize(
        _precluster_texts(texts, segment_index, max_edits, cluster_size)
    )
    edges = _find_cluster_edges(
        preclustered,
        segment_index,
        _generate_probes(texts, segment_index, max_edits),
        max_edits,
        share=4 * cluster_size,
    )
    return (
        texts.join(preclustered.drop("spelling"), "id")
        .join(connected_components(edges).toDF("crowd", "component"), "crowd", "left")
        .selectExpr("block", "text", "coalesce(component, crowd) AS group")
    )
