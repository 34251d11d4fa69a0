"""Plain Parquet tables updated in numbered batches, for clusters without a table format that supports MERGE.

Each batch is written to a new folder and registered as a catalog partition once complete. Write cost scales with the
batch size rather than the table size, and writes are idempotent per batch number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.functions.text import string_literal
from tillhouse.operators.frames import join_null_safe, pack_keys, unpack_keys
from tillhouse.storage import files
from tillhouse.storage.numbered_folders import VersionedFolders
from tillhouse.storage.warehouse import Warehouse

TOMBSTONE_COLUMN = "_removed"

PARTITIONS_PER_STATEMENT = 100
BUCKET_BYTES = 128 * 1024**2
# Compact a table once the cost of reading its changes reaches both this fraction of the snapshot size and the
# minimum byte count. Opening a batch adds a fixed cost, expressed in bytes.
COMPACTION_THRESHOLD_RATIO = 0.25
MIN_CHANGE_BYTES = 64 * 1024**2
BATCH_OPEN_COST_BYTES = 4 * 1024**2


class AppendTable:
    """An append-only catalog table partitioned by `_batch`, created when its first batch is written."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self.qualified_name = warehouse.qualified(name)
        self.warehouse = warehouse
        self._folders = VersionedFolders(warehouse.spark, warehouse.folder(name))
        # The folders are the source of truth. After a restart, the catalog may lack the last batch or be lost entirely.
        if self.batches and warehouse.shows(name, self._folders.root):
            self._add_partitions(self.qualified_name, self.batches[-1:])
        elif self.batches:
            self._register(
                warehouse.spark.read.parquet(self._folders.finished[self.batches[0]])
            )

    @property
    def batches(self) -> list[int]:
        """The committed batch numbers, in ascending order."""
        return sorted(self._folders.finished)

    @property
    def next_batch(self) -> int:
        """The batch number following the last committed batch."""
        return self._folders.next_number

    def append(
        self, batch: int, rows: DataFrame, span_of: str | None = None
    ) -> DataFrame:
        """Write the rows as `batch`, unless it is already committed, and return the stored batch.

        The batch label records its size in bytes and the min/max of the integer expression `span_of`, if given.
        """
        spark = self.warehouse.spark

        def write_batch(folder: str) -> str:
            rows.write.parquet(folder)
            stats = [files.get_folder_size(spark, folder)]
            if span_of:
                stored_df = spark.read.schema(rows.schema).parquet(folder)
                stats += stored_df.selectExpr(
                    f"min({span_of})", f"max({span_of})"
                ).first()
            return "".join(f"{stat}." for stat in stats if stat is not None)

        is_new_table = not self.batches
        folder = self._folders.write(batch, write_batch)
        if is_new_table:
            self._register(rows)
        else:
            self._add_partitions(self.qualified_name, [batch])
        return spark.read.schema(rows.schema).parquet(folder)

    def bytes_of(self, batch: int) -> int:
        """Return the total size of a batch's files in bytes."""
        return self._figures(batch)[0]

    def batches_spanning(self, values: Iterable[int]) -> list[int]:
        """Return the batches whose min/max range contains any of the values, without opening any files."""
        values = sorted(values)
        spans = {batch: self._figures(batch)[1:] for batch in self.batches}
        return [
            n
            for n, span in spans.items()
            if span and bisect_left(values, span[0]) < bisect_right(values, span[1])
        ]

    def batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches."""
        return self._rows(f"_batch IN ({', '.join(map(str, batch_ids))})")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches committed so far, or only those before the given batch."""
        return self._rows(f"_batch < {self.next_batch if before is None else before}")

    def _figures(self, batch: int) -> list[int]:
        return [int(stat) for stat in self._folders.labels[batch].split(".")[:-1]]

    def _rows(self, condition: str) -> DataFrame:
        if not self.batches:
            raise LookupError(f"{self.name} holds no batch yet.")
        return self.warehouse.spark.sql(
            f"SELECT * EXCEPT (_batch) FROM {self.qualified_name} WHERE {condition}"
        )

    def _register(self, rows: DataFrame) -> None:
        schema = rows.selectExpr("*", "0L AS _batch").schema
        add_all_partitions = partial(self._add_partitions, batches=self.batches)
        self.warehouse.swap_in(
            self.name,
            self._folders.root,
            schema,
            "PARTITIONED BY (_batch)",
            add_all_partitions,
        )

    def _add_partitions(self, table: str, batches: Iterable[int]) -> None:
        folders = self._folders.finished
        for chunk in batched(batches, PARTITIONS_PER_STATEMENT):
            partitions = " ".join(
                f"PARTITION (_batch = {n}) LOCATION {string_literal(folders[n])}"
                for n in chunk
            )
            self.warehouse.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}"
            )


class KeyedTable:
    """A merge-on-read table with null-safe keys, exposed through the view `name`.

    Each batch writes only its own rows to `<name>_changes`. They either replace earlier rows with the same key or are
    merged with them using the per-column aggregate functions in `combine`. Adding rows does not read existing data.

    A snapshot is written for the first batch and on each compaction. Snapshots are bucketed by a hash of `found_by`
    (the key by default) so that joins never shuffle them, and sorted by key so that filters can skip files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
        found_by: Sequence[str] = (),
    ) -> None:
        self.name = name
        self.qualified_name = warehouse.qualified(name)
        self.key = list(key)
        self._warehouse = warehouse
        self._combine = combine
        self._hash = f"xxhash64({', '.join(found_by or key)}) AS _hash"
        self._snapshots = VersionedFolders(
            warehouse.spark, warehouse.folder(f"{name}_snapshots")
        )
        self._registered: set[int] = set()
        self._changes = AppendTable(warehouse, f"{name}_changes")
        if self._snapshots.finished:
            warehouse.publish_view(name, self._current(before=None))

    @property
    def next_batch(self) -> int:
        """The batch number following the last committed batch, or 0 if there is none."""
        return max(self._snapshots.next_number, self._changes.next_batch)

    def add(self, batch: int, rows: DataFrame) -> None:
        """Merge the rows into the table by key, unless `batch` is already committed. Each key has at most one row."""
        self._store(batch, rows, replaces=False)

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Upsert the rows, replacing all existing rows with the same keys, unless `batch` is already committed.

        Rows flagged in the optional `TOMBSTONE_COLUMN` are excluded, so a key with only tombstones is deleted.
        """
        self._store(batch, rows, replaces=True)

    def lookup(
        self, keys: DataFrame, before: int, predicate: str = "true"
    ) -> DataFrame:
        """Return the rows that match `keys` on all of its columns, as they were before the given batch.

        `keys` must include the `found_by` columns. `predicate` is pushed down to Parquet for data skipping. Once it is
        true for one version of a row, it must be true for all later versions.
        """
        snapshot, changes = self._parts(before)
        scans = (
            f"FROM {source} SEMI JOIN {{keys}} USING (_hash) WHERE {predicate}"
            for source in (snapshot, *changes)
        )
        query = self._resolved(
            " UNION ALL ".join(f"SELECT * {scan}" for scan in scans), before
        )
        candidates_df = self._warehouse.spark.sql(
            query, keys=keys.selectExpr(self._hash)
        )
        return join_null_safe(candidates_df, keys, keys.columns, "semi")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch."""
        return self._warehouse.spark.sql(
            self._current(self.next_batch if before is None else before)
        )

    def _store(self, batch: int, rows: DataFrame, replaces: bool) -> None:
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in rows.columns else lit(False)
        )
        if not self._snapshots.finished:
            self._write_snapshot(
                batch, rows.filter(~is_deleted).drop(TOMBSTONE_COLUMN), size=0
            )
        elif batch >= self.next_batch:
            cast_cols = [
                col(name).cast(dtype) for name, dtype in self._types(batch).items()
            ]
            changes_df = rows.select(
                *cast_cols,
                lit(replaces).alias("_replaces"),
                is_deleted.alias(TOMBSTONE_COLUMN),
            )
            self._changes.append(batch, changes_df.selectExpr(self._hash, "*"))
            self._compact_if_due(batch)
        self._warehouse.publish_view(self.name, self._current(before=None))

    def _compact_if_due(self, batch: int) -> None:
        snapshot_id = self._last_snapshot(batch)
        snapshot_bytes = int(self._snapshots.labels[snapshot_id].rstrip("."))
        change_bytes = sum(
            self._changes.bytes_of(n) + BATCH_OPEN_COST_BYTES
            for n in self._changes.batches
            if n > snapshot_id
        )
        if change_bytes >= max(
            COMPACTION_THRESHOLD_RATIO * snapshot_bytes, MIN_CHANGE_BYTES
        ):
            self._write_snapshot(batch, self.read(), snapshot_bytes + change_bytes)

    def _write_snapshot(self, batch: int, rows: DataFrame, size: int) -> None:
        spark = self._warehouse.spark
        table = self._warehouse.qualified(f"{self.name}_snapshot_{batch}")
        num_buckets = max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES)
        hashed_df = rows.selectExpr(self._hash, "*")

        def write_buckets(folder: str) -> str:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            repartitioned_df = unpack_keys(
                pack_keys(hashed_df, *self.key).repartition(num_buckets, "_hash"),
                *self.key,
                like=hashed_df,
            )
            writer = repartitioned_df.write.bucketBy(num_buckets, "_hash").sortBy(
                *self.key
            )
            writer.saveAsTable(table, "parquet", path=folder)
            files.write_record(
                spark,
                f"{folder}/_layout",
                {"columns": hashed_df.schema.jsonValue(), "buckets": num_buckets},
            )
            return f"{files.get_folder_size(spark, folder)}."

        self._snapshots.write(batch, write_buckets)
        self._registered.add(batch)

    def _last_snapshot(self, before: int | None) -> int:
        snapshot_id = max(
            (n for n in self._snapshots.finished if before is None or n < before),
            default=None,
        )
        if snapshot_id is None:
            raise LookupError(f"{self.name} holds no batch yet.")
        return snapshot_id

    def _snapshot_table(self, before: int | None) -> str:
        snapshot_id = self._last_snapshot(before)
        name = f"{self.name}_snapshot_{snapshot_id}"
        folder = self._snapshots.finished[snapshot_id]
        if snapshot_id not in self._registered and not self._warehouse.shows(
            name, folder
        ):
            layout = files.read_record(self._warehouse.spark, f"{folder}/_layout")
            bucket_clause = f"CLUSTERED BY (_hash) INTO {layout['buckets']} BUCKETS"
            self._warehouse.swap_in(
                name, folder, StructType.fromJson(layout["columns"]), bucket_clause
            )
        self._registered.add(snapshot_id)
        return name

    def _types(self, before: int | None) -> dict[str, str]:
        return dict(self._warehouse.table(self._snapshot_table(before)).dtypes[1:])

    def _parts(self, before: int | None) -> tuple[str, list[str]]:
        """Build queries for the last snapshot before a batch and any changes since. `None` includes future changes."""
        snapshot_id = self._last_snapshot(before)
        table = self._warehouse.qualified(self._snapshot_table(before))
        snapshot = f"(SELECT *, true AS _replaces, false AS {TOMBSTONE_COLUMN}, {snapshot_id}L AS _batch FROM {table})"
        batch_filter = f"_batch > {snapshot_id}" + (
            "" if before is None else f" AND _batch < {before}"
        )
        has_changes = snapshot_id + 1 < min(self.next_batch, before or self.next_batch)
        return (
            snapshot,
            [f"(SELECT * FROM {self._changes.qualified_name} WHERE {batch_filter})"]
            * has_changes,
        )

    def _resolved(self, versions_sql: str, before: int | None) -> str:
        """Build a query that merges each key's row versions, applying replacements, tombstones and aggregates."""
        key = ", ".join(self.key)
        types = self._types(before)
        active_sql = f"""(SELECT *, max(IF(_replaces, _batch, 0)) OVER (PARTITION BY {key}) AS _since FROM ({versions_sql}))
                       WHERE _batch >= _since AND NOT {TOMBSTONE_COLUMN}"""
        if not self._combine:
            return f"SELECT {', '.join(types)} FROM {active_sql}"
        agg_exprs = {
            name: f"CAST({agg}({name}) AS {types[name]}) AS {name}"
            for name, agg in self._combine.items()
        }
        return f"SELECT {', '.join(agg_exprs.get(name, name) for name in types)} FROM {active_sql} GROUP BY {key}"

    def _current(self, before: int | None) -> str:
        snapshot, changes = self._parts(before)
        base_sql = f"SELECT {', '.join(self._types(before))} FROM {snapshot}"
        if not changes:
            return base_sql
        affected_sql = f"SELECT * FROM {snapshot} SEMI JOIN {changes[0]} USING (_hash) UNION ALL {changes[0]}"
        return f"{base_sql} ANTI JOIN {changes[0]} USING (_hash) UNION ALL {self._resolved(affected_sql, before)}"
