"""Line-level deduplication: align overlapping documents and remove blocks that also occur in an earlier document.

Two documents that share a rare line most likely overlap, so each document with a rare line is paired with the previous
one containing it. For lines of any frequency, each document is also paired with the first one containing the line,
which is found by aggregation. A passage in a million documents is therefore still removed without sending them all to
one task. A short line found in many documents is *boilerplate* and is removed like a long line. A short line found in
few is removed only as part of a larger block, which any of those documents may contain, so all of them are paired.

Pairs are aligned by patience diff on their line hashes, and any remaining shared lines (moved or repeated) are then
matched in any order. The shorter document (`guest`) is shuffled to the longer one (`host`), so the cost of a pair does
not grow with the longer document. A host with many guests is replicated across several shards (`lane`), which any task
can align. The full texts are shuffled only once, to join them with their deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import split

from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.documents import (
    ID_EXPR,
    KEY,
    ROW_HASH_EXPR,
    unpack_documents,
    pack_documents,
)
from tillhouse.llm.patience import MatchingBlock, IndexedSequence, find_covering_blocks
from tillhouse.operators.frames import aggregate, evaluate_once
from tillhouse.storage.scratch import materialize

# Target number of `guest` lines per shard. The `host` document's line count is used instead if it is larger.
LINES_PER_SHARD = 512


def _hash_document_lines(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's line lengths and two independent hashes per line: one for pairing, one for alignment."""
    lines_expr = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r')) AS lines"
    doc_lines = docs.filter("text IS NOT NULL").selectExpr(
        ID_EXPR, ROW_HASH_EXPR, lines_expr
    )
    key_expr = f"struct(xxhash64(line) AS key, IF(octet_length(line) < {min_bytes}, xxhash64(1, line), NULL) AS short_hash)"
    return doc_lines.selectExpr(
        "struct(id, row, size(lines) AS lines) AS doc",
        f"transform(array_distinct(array_remove(lines, '')), line -> {key_expr}) AS keys",
        "transform(lines, line -> xxhash64(1, line)) AS hashes",
        "transform(lines, line -> octet_length(line)) AS lengths",
    ).dropDuplicates(["doc"])


def _find_shared_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per (document, line) for lines in multiple `documents`. Only short lines have a `short_hash`."""
    occurrences = hashed_docs.selectExpr("doc", "inline(keys)")
    line_stats = aggregate(
        occurrences, ["key"], documents="count(*)", first_holder="min(doc)"
    )
    return materialize(
        occurrences.join(materialize(line_stats.filter("documents > 1")), "key")
    )


def _find_candidate_pairs(
    shared: DataFrame, rare_documents: int, boilerplate_documents: int
) -> DataFrame:
    with_previous = shared.filter(f"documents <= {rare_documents}").selectExpr(
        "doc", "lag(doc) OVER (PARTITION BY key ORDER BY doc) AS partner"
    )
    with_first = shared.selectExpr("doc", "first_holder AS partner")
    with_all = (
        shared.filter(f"short_hash IS NOT NULL AND documents < {boilerplate_documents}")
        .selectExpr("doc", "collect_list(doc) OVER (PARTITION BY key) AS holders")
        .selectExpr("doc", "explode(holders) AS partner")
    )
    return (
        with_previous.union(with_first)
        .union(with_all)
        .filter("partner < doc")
        .distinct()
    )


def _assign_shards(pairs: DataFrame) -> DataFrame:
    """Return one row per `doc` in each shard (`lane`) of a `host`.

    `is_later` says whether the document sorts after the host, and is null for the host itself.
    """
    by_length_expr = (
        "IF(doc.lines > partner.lines, array(doc, partner), array(partner, doc))"
    )
    ordered_pairs = materialize(
        pairs.selectExpr(
            f"{by_length_expr}[0] AS host", f"{by_length_expr}[1] AS guest"
        )
    )
    shard_count_expr = (
        f"ceil(sum(guest.lines) / greatest(host.lines, {LINES_PER_SHARD}))"
    )
    shard_counts = materialize(
        aggregate(ordered_pairs, ["host"], lanes=shard_count_expr)
    )
    # A host's shard IDs are consecutive, so its shards are distributed round-robin across tasks.
    first_shard_expr = "shiftrightunsigned(host.row, 2)"
    assignments = ordered_pairs.join(shard_counts, "host").selectExpr(
        "guest AS doc",
        "host.row AS host",
        "guest > host AS is_later",
        f"{first_shard_expr} + pmod(guest.row, lanes) AS lane",
    )
    all_shards_expr = (
        f"explode(sequence({first_shard_expr}, {first_shard_expr} + lanes - 1))"
    )
    return assignments.union(
        shard_counts.selectExpr("host", "host.row", "NULL", all_shards_expr)
    )


class _DocumentLines:
    """A document's non-blank `lines`. Blank lines are so common that they would cause spurious matches."""

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        boilerplate: np.ndarray | None,
        min_bytes: int,
    ):
        non_blank = np.flatnonzero(lengths)
        self.lines = IndexedSequence(hashes[non_blank].tolist())
        self.min_bytes = min_bytes
        self.numbers = [*non_blank.tolist(), len(lengths)]
        weights = lengths[non_blank].tolist()
        for line_hash in () if boilerplate is None else boilerplate.tolist():
            for pos in self.lines.places[line_hash]:
                weights[pos] = min_bytes
        self.weight_before = [0, *accumulate(weights)]

    def blanks_before(self, place: int) -> int:
        return self.numbers[place] - (self.numbers[place - 1] + 1 if place else 0)

    def is_beyond_chance(self, block: MatchingBlock) -> bool:
        """Return whether the block reaches `min_bytes`, contains boilerplate or spans the whole document."""
        weight = (
            self.weight_before[block.left + block.size] - self.weight_before[block.left]
        )
        return weight >= self.min_bytes or block.size == len(self.lines.items)

    def blocks_shared_with(self, earlier: _DocumentLines) -> Iterator[tuple[int, int]]:
        """Yield the first and last line of each shared block, including adjacent blank lines common to both."""
        for start, earlier_start, size in find_covering_blocks(
            self.lines, earlier.lines, self.is_beyond_chance
        ):
            before = min(
                self.blanks_before(start), earlier.blanks_before(earlier_start)
            )
            after = min(
                self.blanks_before(start + size),
                earlier.blanks_before(earlier_start + size),
            )
            yield self.numbers[start] - before, self.numbers[start + size - 1] + after


def find_shared_blocks(
    docs: DataFrame,
    min_block_bytes: int = 30,
    rare_documents: int = 100,
    boilerplate_documents: int = 5,
) -> DataFrame:
    """Return aligned and moved blocks: the keys of the later `doc` and its `partner`, `first_line` and `last_line`.

    Line numbers are zero-based and refer to the later document. A line is rare if it occurs in at most
    `rare_documents` documents. A line under `min_block_bytes` is short, and a short line is boilerplate if it occurs
    in at least `boilerplate_documents` documents.
    """

    def align_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        columns = (
            batch[name].to_numpy(False) for name in ("hashes", "lengths", "boilerplate")
        )
        doc_lines = [
            _DocumentLines(*values, min_block_bytes) for values in zip(*columns)
        ]
        assignments = list(
            enumerate(zip(batch["host"].to_pylist(), batch["is_later"].to_pylist()))
        )
        row_by_host = {
            host: row for row, (host, is_later) in assignments if is_later is None
        }
        matches = []
        for row, (host, is_later) in assignments:
            if is_later is not None:
                doc, partner = (
                    (row, row_by_host[host]) if is_later else (row_by_host[host], row)
                )
                blocks = doc_lines[doc].blocks_shared_with(doc_lines[partner])
                matches += [(doc, partner, *block) for block in blocks]
        later, earlier, first_lines, last_lines = (
            np.array(matches, np.int32).reshape(-1, 4).T
        )
        yield [
            batch["doc"].take(later),
            batch["doc"].take(earlier),
            first_lines,
            last_lines,
        ]

    hashed_docs = materialize(_hash_document_lines(docs, min_block_bytes))
    shared = _find_shared_lines(hashed_docs)
    boilerplate_lines = shared.filter(
        f"short_hash IS NOT NULL AND documents >= {boilerplate_documents}"
    )
    boilerplate = aggregate(
        boilerplate_lines, ["doc"], boilerplate="collect_list(short_hash)"
    )
    annotated = hashed_docs.drop("keys").join(boilerplate, "doc", "left")
    sharded = _assign_shards(
        _find_candidate_pairs(shared, rare_documents, boilerplate_documents)
    ).join(annotated, "doc")
    key_type = "STRUCT<id: BIGINT, row: BIGINT, lines: INT>"
    return map_slices(
        sharded,
        align_pairs,
        f"doc {key_type}, partner {key_type}, first_line INT, last_line INT",
        together="lane",
    )


def delete_shared_blocks(
    docs: DataFrame,
    min_block_bytes: int = 30,
    rare_documents: int = 100,
    boilerplate_documents: int = 5,
) -> DataFrame:
    """Remove blocks shared with an earlier document from `text`, and add `n_lines` and `n_lines_removed`.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blocks under
    `min_block_bytes` may match by chance and are kept, unless they span the whole document or contain a line found in
    at least `boilerplate_documents` documents. Moved and repeated blocks are also removed. Blank lines do not split a
    block: those inside it are removed, as are adjacent ones common to both documents. A non-blank line is always kept
    in the first document that contains it.

    Documents are ordered by `doc_id`, nulls last, with a hash breaking ties between different texts. Duplicate rows
    count as one document and get the same result. Null text stays null and has no lines; a full duplicate becomes
    empty. Empty input gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    blocks = find_shared_blocks(
        docs, min_block_bytes, rare_documents, boilerplate_documents
    )
    deleted_lines = blocks.selectExpr(
        "doc.*", "explode(sequence(first_line, last_line)) AS line"
    )
    with_deletions = pack_documents(docs).join(
        aggregate(deleted_lines, KEY, deleted="collect_set(line)"), KEY, "left"
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), deleted), line -> lines[line])"
    # Without evaluate_once, a downstream filter on the text would re-split it for every kept line.
    return unpack_documents(
        evaluate_once(with_deletions.withColumn("lines", split("document.text", "\n"))),
        text=rf"IF(deleted IS NULL, document.text, array_join({kept_lines_expr}, '\n'))",
        n_lines="CAST(coalesce(array_size(lines), 0) AS BIGINT)",
        n_lines_removed="CAST(coalesce(array_size(deleted), 0) AS BIGINT)",
    )
