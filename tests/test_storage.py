"""Tests for atomic table writes, idempotent batches and scoped cleanup of scratch directories."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.made_up import make_df
from tillhouse.storage import batch_tables, files, scratch
from tillhouse.storage.batch_tables import TOMBSTONE_COLUMN, AppendTable, KeyedTable
from tillhouse.storage.warehouse import Warehouse


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 90, id, raise_error('stopped')) AS id"
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table("numbers", make_failing_df(spark))
    assert ids(warehouse.table("numbers")) == [0, 1]


def test_previous_version_remains_readable_after_replace(spark, warehouse):
    previous_df = warehouse.replace_table("numbers", spark.range(2))
    warehouse.replace_table(
        "numbers", spark.range(5, 7).selectExpr("id", "nullif(id, 5) AS part"), ["part"]
    )
    assert (ids(previous_df), ids(warehouse.table("numbers"))) == ([0, 1], [5, 6])


@pytest.mark.parametrize("kind", ["TABLE {} USING parquet", "VIEW {}"])
def test_replace_overwrites_externally_created_table_or_view(spark, warehouse, kind):
    spark.sql(
        f"CREATE {kind.format(warehouse.qualified('numbers'))} AS SELECT 9L AS id"
    )
    warehouse.replace_table("numbers", spark.range(3))
    assert ids(warehouse.table("numbers")) == [0, 1, 2]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_with_same_schema_does_not_drop_table(
    spark, warehouse, executed_plans, partition_by
):
    warehouse.replace_table(
        "numbers", spark.range(2).selectExpr("id % 3 AS part", "id"), partition_by
    )
    executed_plans()
    warehouse.replace_table(
        "numbers", spark.range(5, 8).selectExpr("id % 3 AS part", "id"), partition_by
    )
    assert not any("DropTable" in plan for plan in executed_plans())
    assert ids(spark.newSession().table(warehouse.qualified("numbers"))) == [5, 6, 7]


def test_opening_table_avoids_per_batch_filesystem_calls(
    spark, warehouse, executed_plans, monkeypatch
):
    table = AppendTable(warehouse, "numbers")
    calls = []
    for batch in range(6):
        table.append(batch, spark.range(10 * batch, 10 * batch + 5), span_of="id")
    executed_plans()
    monkeypatch.setattr(
        files,
        "locate",
        lambda *args, locate=files.locate: calls.append(args) or locate(*args),
    )
    reopened = AppendTable(warehouse, "numbers")
    assert reopened.batches_spanning([7, 24, 50]) == [2, 5]
    assert len(calls) == 1 and not any("DropTable" in plan for plan in executed_plans())


def test_added_rows_are_aggregated_without_shuffling_snapshot(
    spark, warehouse, many_partitions, executed_plans
):
    aggs = {"total": "sum", "most": "max"}
    table = KeyedTable(warehouse, "tallies", ["id"], aggs)
    table.add(0, spark.range(100).selectExpr("id", "1L AS total", "5 AS most"))
    executed_plans()
    table.add(1, spark.range(98, 102).selectExpr("id", "2L AS total", "3 AS most"))
    assert not any("FileScan" in plan for plan in executed_plans())
    table.replace(2, spark.range(99, 100).selectExpr("id", "7L AS total", "0 AS most"))

    reopened = KeyedTable(
        Warehouse(spark, f"{warehouse.schema}_again", warehouse.location),
        "tallies",
        ["id"],
        aggs,
    )
    expected = [(97, 1, 5), (98, 3, 5), (99, 7, 0), (100, 2, 3), (101, 2, 3)]
    for df in (
        reopened.lookup(spark.range(97, 200), before=3),
        reopened.read().filter("id > 96"),
    ):
        executed_plans()
        assert sorted(df.collect()) == expected
        scans = [
            line
            for line in executed_plans()[0].splitlines()
            if "FileScan" in line and "tallies_snapshot" in line
        ]
        assert scans and all("Bucketed: true" in scan for scan in scans)


def test_empty_keyed_table_reopens_without_catalog_entry(spark, warehouse):
    KeyedTable(warehouse, "numbers", ["id"]).replace(0, spark.range(0))
    reopened = KeyedTable(
        Warehouse(spark, f"{warehouse.schema}_again", warehouse.location),
        "numbers",
        ["id"],
    )
    reopened.replace(1, spark.range(2))
    assert ids(reopened.read()) == [0, 1]


def test_batches_are_idempotent_and_recoverable_without_catalog_entry(spark, warehouse):
    table = AppendTable(warehouse, "numbers")
    with pytest.raises(LookupError):
        table.read()
    table.append(0, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(1, make_failing_df(spark))

    other_warehouse = Warehouse(spark, f"{warehouse.schema}_again", warehouse.location)
    reopened = AppendTable(other_warehouse, "numbers")
    assert reopened.next_batch == 1
    for _ in range(2):
        reopened.append(1, spark.range(2, 4))
    assert ids(other_warehouse.table("numbers")) == [0, 1, 2, 3]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        batch_tables, "MIN_CHANGE_BYTES", 3 * batch_tables.BATCH_OPEN_COST_BYTES
    )
    rng = random.Random(3)
    table = KeyedTable(warehouse, "values_by_id", ["id"])
    states = [{}]
    for batch in range(8):
        changes = [
            (key, batch, rng.random() < 0.3) for key in rng.sample([None, *range(8)], 4)
        ]
        table.replace(
            batch,
            make_df(spark, changes, f"id INT, value INT, {TOMBSTONE_COLUMN} BOOLEAN"),
        )
        merged = states[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
        actual_rows = warehouse.table(table.name).collect()
        assert (len(actual_rows), dict(actual_rows)) == (len(states[-1]), states[-1])
    assert [dict(table.read(before).collect()) for before in (1, 3, 5)] == [
        states[1],
        states[3],
        states[5],
    ]


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_dir = Path(urlparse(scratch.create_scratch_folder(spark)).path)
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert ids(outer_df) == [0, 1]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
