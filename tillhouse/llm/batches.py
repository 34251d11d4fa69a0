"""Running vectorised kernels over a DataFrame in small slices, so that a task's memory does not grow with its input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets

# A slice holds about this many bytes or list elements, plus at most one row or group that is longer.
SLICE_SIZE = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _slice_batch(
    batch: pa.RecordBatch, allowed_cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    size_before = lengths_to_offsets(_row_sizes(batch))[allowed_cuts[:-1]]
    for start, end in pairwise(allowed_cuts[run_offsets(size_before // SLICE_SIZE)]):
        yield batch.slice(start, end - start)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about `SLICE_SIZE`, none of them empty."""
    for batch in batches:
        yield from _slice_batch(batch, np.arange(len(batch) + 1))


def _slice_batches_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    unfinished: list[pa.RecordBatch] = []
    for arrived in filter(len, batches):
        batch = pa.concat_batches([*unfinished, arrived]) if unfinished else arrived
        group_starts = run_offsets(batch[key].to_numpy(zero_copy_only=False))[:-1]
        yield from _slice_batch(batch, group_starts)
        unfinished = [batch.take(np.arange(group_starts[-1], len(batch)))]
    yield from unfinished


def map_slices(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    together: str | None = None,
) -> DataFrame:
    """The rows that `kernel` yields, as columns in the order of `schema`, for each slice of `rows`.

    With `together`, rows are shuffled by that column of hashes, consecutive values to consecutive tasks, and a slice
    holds only whole groups. Unlike `applyInArrow`, one call serves many small groups. The caller bounds their size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            _slice_batches_by_group(batches, together)
            if together
            else slice_batches(batches)
        ):
            for columns in kernel(part):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    run.__name__ = kernel.__name__
    if together:
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionById(
            tasks, pmod(together, lit(tasks)).cast("int")
        ).sortWithinPartitions(together)
    return rows.mapInArrow(run, schema)


def annotate(
    rows: DataFrame, inputs: Sequence[str], kernel: Callable[..., Columns], added: str
) -> DataFrame:
    """The rows with the columns `added`, which `kernel` computes from the columns `inputs`. Nothing is shuffled."""
    new = StructType.fromDDL(added)
    kept = rows.drop(*new.names).schema
    count = len(kept)

    def extend(part: pa.RecordBatch) -> Iterator[Columns]:
        yield [*part.columns[:count], *kernel(*part.columns[count:])]

    # Columns cross to Python under numbers, so that no name of the caller's can get in the way.
    extend.__name__ = kernel.__name__
    sent = rows.select(
        *(col(f"`{name.replace('`', '``')}`") for name in kept.names), *inputs
    )
    numbered = sent.toDF(*(f"c{place}" for place in range(len(sent.columns))))
    schema = StructType(
        [
            StructField(f"c{place}", field.dataType)
            for place, field in enumerate([*kept, *new])
        ]
    )
    return map_slices(numbered, extend, schema).toDF(*kept.names, *new.names)
