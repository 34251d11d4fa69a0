"""Tests for behaviour common to all corpus jobs, and for each stage of the pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    replace_random_words,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.__main__ import main
from tillhouse.storage.scratch import materialize


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def test_cli_writes_one_row_per_document(spark, corpus_dir, corpus, tmp_path):
    main(["document_fingerprints", corpus_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(corpus)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    clean_text = random_text("clean", 300, "бвгдеиклмя")
    passage = random_text("passage", 60, "бвгдеиклмя")
    # Synthetic documents: an original, a toxic one, an exact duplicate, a near duplicate and one quoting a passage.
    original = f"{clean_text}\n{passage}"
    texts = [
        original,
        "you stupid worthless idiot",
        original,
        replace_random_words(f"{clean_text} {passage}", 1, 2),
    ]
    synthetic_rows = [
        (20_000 + n, text, "en", "tiny", len(text))
        for n, text in enumerate([*texts, f"своя строка\n{passage}"])
    ]
    docs = jobs.read_corpus_table(spark, corpus_dir)
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame(synthetic_rows, docs.schema))
    )
    docs = docs.selectExpr(
        "*", "'mine' AS position", "'mine' AS n_lines", "'mine' AS toxic_probability"
    )
    schema, doc_counts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        assert preserves_conflicting_columns(rows)
        assert {(row.position, row.n_lines, row.toxic_probability) for row in rows} == {
            ("mine",) * 3
        }
        assert all(row.n_chars in (None, len(row.text or "")) for row in rows)
        doc_counts_by_stage[name] = Counter(
            row.doc_id - 20_000 for row in rows if row.source == "tiny"
        )
    assert doc_counts_by_stage == {
        "toxicity": Counter([0, 2, 3, 4]),
        "line_dedup": Counter([0, 3, 4]),
        "near_duplicates": Counter([0, 4]),
        "mixing": {0: 3, 4: 3},
        "bpe": {0: 3, 4: 3},
    }
    assert {row.text for row in rows if row.doc_id == 20_004} == {"своя строка"}
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
