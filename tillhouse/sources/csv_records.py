"""Strict, parallel CSV parsing with support for multiline quoted fields.

Spark's CSV reader tolerates malformed quoting, and reads each file in a single task in multiline mode. This module
reads files as plain text using Spark's normal input splits. The first pass computes each split's final quote state
for both possible initial states (inside or outside quotes). Chaining those transitions gives each split's actual
initial state, which the second pass uses to merge lines into records. Each record is then validated and split into
fields once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.functions import csv_text
from tillhouse.functions.text import string_literal
from tillhouse.operators.frames import aggregate, evaluate_once
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize

# Sample size for line separator detection. A sample with CR but no LF indicates CR line endings.
SNIFF_SAMPLE_BYTES = 1 << 16
BATCH_CHARACTERS = 4 << 20

_SPLIT_KEY = ("file", "split")


def _lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
        f"{csv_text.ends_inside_quotes('value')} AS opens",
        f"{csv_text.closes_quoted_field('value')} AS closes",
    )


def _build_quote_state_lookup(lines: DataFrame) -> Callable[[tuple[str, int]], bool]:
    """Return a function that checks whether a split starts inside a quoted field.

    A line that only opens or only closes quotes sets the quote state regardless of its previous value; a line that
    does both toggles it. A split's final state is therefore the last state set, inverted once per subsequent toggle.
    Only one small row per split is shuffled and collected.
    """
    transitions = evaluate_once(lines.drop("line")).where("opens OR closes")
    # IDs are consecutive within a partition, so subtracting two `place` values counts the transitions between them.
    numbered = transitions.selectExpr("*", "monotonically_increasing_id() AS place")
    last_set_state = "max_by(opens, place) FILTER (WHERE opens <> closes)"
    toggle_count = (
        "coalesce(max(place) - max(place) FILTER (WHERE opens <> closes), count(*))"
    )
    end_states = {
        name: f"coalesce({last_set_state}, {initial_state}) <> ({toggle_count} % 2 = 1)"
        for name, initial_state in (("from_outside", False), ("from_inside", True))
    }
    splits = (
        aggregate(numbered, _SPLIT_KEY, **end_states)
        .toArrow()
        .sort_by([(name, "ascending") for name in _SPLIT_KEY])
    )
    split_keys, quote_states = [], [False]
    for file, file_splits in groupby(splits.to_pylist(), itemgetter("file")):
        for split in file_splits:
            split_keys.append((file, split["split"]))
            quote_states.append(
                split["from_inside" if quote_states[-1] else "from_outside"]
            )
        if quote_states[-1]:
            raise ValueError(f"A quoted field of {file} never closes.")
    # Splits without transitions have no row, so use the final state of the closest preceding split that has one.
    return lambda split_key: quote_states[bisect_left(split_keys, split_key)]


def _merge_multiline_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Merge the lines of multiline records within each split. A record is complete if `begins` and `ends` are true."""
    starts_in_quotes = _build_quote_state_lookup(lines)
    columns = {
        "file": "string",
        "split": "int64",
        "place": "int64",
        "text": "string",
        "begins": "bool",
        "ends": "bool",
    }
    row_type = pa.struct(list(columns.items()))
    batch_characters = BATCH_CHARACTERS

    def merge_split_lines(
        split_key: tuple[str, int], split_rows: Iterable[tuple]
    ) -> Iterator[tuple]:
        in_quotes = starts_in_quotes(split_key)
        buffered_lines = []
        starts_record = not in_quotes
        for line_index, (_, _, line, opens, closes) in enumerate(split_rows):
            buffered_lines.append(line)
            in_quotes = not closes if in_quotes else opens
            if not in_quotes:
                yield *split_key, line_index, line_sep.join(
                    buffered_lines
                ), starts_record, True
                buffered_lines, starts_record = [], True
        if buffered_lines:
            yield *split_key, line_index, line_sep.join(
                buffered_lines
            ), starts_record, False

    def merge_partition_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(col.to_numpy(False).tolist() for col in batch.columns))
        )
        records, batch_size = [], 0
        for split_key, split_rows in groupby(rows, itemgetter(0, 1)):
            for record in merge_split_lines(split_key, split_rows):
                records.append(record)
                batch_size += len(record[3]) + len(record)
                if batch_size >= batch_characters:
                    yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))
                    records, batch_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))

    return lines.mapInArrow(merge_partition_lines, from_arrow_type(row_type))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize the records of a CSV file or directory as `file`, sort key `place` and unquoted `fields`.

    Empty lines are skipped. `fields` is null if text follows a closing quote. An unclosed quote raises `ValueError`.
    """
    sample = (
        b"\n"
        if files.is_folder(spark, path)
        else files.read_first_bytes(spark, path, SNIFF_SAMPLE_BYTES)
    )
    line_sep = "\r" if b"\r" in sample and b"\n" not in sample else "\n"
    merged = materialize(
        _merge_multiline_records(_lines(spark, path, line_sep), line_sep)
    )

    # Reassemble records that cross split boundaries. Each split contributes at most two fragments.
    fragments = merged.where("NOT (begins AND ends)").selectExpr(
        "*", "count_if(begins) OVER (PARTITION BY file ORDER BY split, place) AS number"
    )
    reassembled = aggregate(
        fragments,
        ["file", "number"],
        split="min(split)",
        place="min_by(place, split)",
        text=f"array_join(sort_array(collect_list(struct(split, text))).text, {string_literal(line_sep)})",
    )
    complete = (
        merged.where("begins AND ends")
        .drop("begins", "ends")
        .unionByName(reassembled.drop("number"))
    )
    records_expr = f"IF({csv_text.has_valid_quoting('text')}, {csv_text.split_records('text')}, array(NULL))"
    records = complete.selectExpr(
        "* EXCEPT (text)", f"posexplode({records_expr}) AS (number, record)"
    )
    fields_expr = (
        f"transform({csv_text.fields('record')}, field -> {csv_text.unquoted('field')})"
    )
    return materialize(
        records.selectExpr(
            "file", "struct(split, place, number) AS place", f"{fields_expr} AS fields"
        )
    )
