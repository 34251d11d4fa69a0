"""Tests for source mixing: targets against iterative redistribution, and positions against the schedules."""

import re
from collections import Counter

import pytest

from tests.llm.made_up import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, mixing

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULE_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def reference_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def build_mix_plan(spark, rows, schedules=None, **options):
    sizes = mixing.compute_document_sizes(spark.createDataFrame(rows, SCHEMA))
    schedules = (
        spark.createDataFrame(schedules, SCHEDULE_SCHEMA)
        if schedules
        else mixing.build_ramp_schedules(sizes)
    )
    return mixing.plan_mix(sizes, schedules, **options)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, many_partitions):
    counts = {"a": 400, "B": 1, "é": 30, "\uffee": 55, "🙂": 9, "": 70, None: 20}
    rows = [
        (n, "w " * 10, source) for source, count in counts.items() for n in range(count)
    ] + [(0, None, "silent")]
    plan = build_mix_plan(spark, rows).collect()
    targets = reference_mix_targets(
        {source: 10 * count for source, count in counts.items()} | {"silent": 0}
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        sample_counts = [len(row.positions) for row in plan if row.source == source]
        assert (
            abs(10 * sum(sample_counts) - target) <= 5
            and max(sample_counts) - min(sample_counts) <= 1
            and max(sample_counts) <= 3
        )


def test_training_order_follows_source_schedules(spark, many_partitions):
    schedules = {"fading": [2.0, 0.0], "late": [0.0, 0.0, 4.0], "level": [1.0, 1.0]}
    expected_cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "level": lambda t: t,
    }
    rows = [
        (n, "word", source)
        for source in [*schedules, "unscheduled"]
        for n in range(200)
    ]
    plan = build_mix_plan(spark, rows, list(schedules.items()), share=0.75)
    order = mixing.build_training_order(plan).orderBy("step").collect()
    assert [row.step for row in order] == list(range(1, 601))
    assert [row.position for row in order] == sorted(row.position for row in order)
    for source, cdf in expected_cdfs.items():
        cdf_values = [cdf(row.position) for row in order if row.source == source]
        assert cdf_values == pytest.approx([(n + 0.5) / 200 for n in range(200)])


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="none of them null or negative"):
        build_mix_plan(spark, [(1, "word", "a")], [("a", [1.0, -1.0])])


def test_edge_case_rows_appear_once_per_planned_position_in_training_order(
    spark, many_partitions
):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (n, "a few words", "small") for n in range(5)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.build_ramp_schedules(sizes))
    ordered_rows = mixing.order_training_documents(docs, plan).collect()
    expected_order = sorted(
        (position, row.doc_id) for row in plan.collect() for position in row.positions
    )
    assert [
        (row.position, row.doc_id) for row in ordered_rows
    ] == expected_order and preserves_conflicting_columns(ordered_rows)
    assert sum(row.source == "small" for row in ordered_rows) == 15 and all(
        row.text.strip() for row in ordered_rows
    )


def test_job_meets_targets_regardless_of_partitioning(
    spark, settings, corpus_dir, corpus
):
    rows = jobs.curriculum_mix(spark, corpus_dir).collect()
    doc_sizes = [
        (
            doc["doc_id"],
            doc["source"],
            len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "")),
        )
        for doc in corpus
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        doc_sizes
    )
    source_sizes = {
        source: sum(size for _, doc_source, size in doc_sizes if doc_source == source)
        for _, source, _ in doc_sizes
    }
    for source, target in reference_mix_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken <= 3 * row.size and (row.first_step is None) == (row.taken == 0)
            for row in source_rows
        )
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(map(str, jobs.curriculum_mix(spark, corpus_dir).collect())) == sorted(
        map(str, rows)
    )
