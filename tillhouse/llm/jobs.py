"""Corpus jobs that run each operator with its production settings on the full tables in a data directory.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and `pages`
(page_id, url, html). Where an operator returns texts or tokens, its job reports their sizes and digests.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import (
    bpe,
    fingerprints,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    text_signals,
    toxicity,
    warc,
)
from tillhouse.operators.frames import join_null_safe
from tillhouse.sources.tables import table_path
from tillhouse.storage.scratch import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

# Documents at or above this probability are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Pages have no capture timestamp. A fixed value keeps the archives deterministic across reruns.
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def load_default_codec(tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load `TOKENIZER_FILE` from a local directory, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Codec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_default_codec(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the `labels` table, predicting `spam` (1 - `quality`) and then `toxic`."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return toxicity.train(_read_texts(spark, data_dir), labels, ["spam", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is classified as toxic."""
    return toxicity.score(
        _read_texts(spark, data_dir), fit_toxicity_chain(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"toxic_probability >= {TOXICITY_THRESHOLD} AS toxic",
        "toxic_probability",
        "spam_probability",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest from features that are statistically improbable in this corpus."""
    docs = _read_texts(spark, data_dir)
    return fingerprints.fingerprint(
        docs, fingerprints.compute_entropy_ranks(docs)
    ).drop("text")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return substring_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of others with Jaccard similarity >= 0.8."""
    return jaccard_join.find_similarity_clusters(_read_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    return line_dedup.delete_shared_blocks(_read_texts(spark, data_dir))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2 and 3, and return each document's sampled word count and training positions."""
    sizes = mixing.compute_document_sizes(read_corpus_table(spark, data_dir))
    plan = materialize(mixing.plan_mix(sizes, mixing.build_ramp_schedules(sizes)))
    join_keys = ["id", "row", "source", "position"]
    first_steps = (
        mixing.build_training_order(plan).filter("epoch = 0").select(*join_keys, "step")
    )
    return join_null_safe(
        plan.selectExpr("*", "get(positions, 0) AS position"),
        first_steps,
        join_keys,
        "left",
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
        "step AS first_step",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by a weighted vote of text quality rules. Very short or repetitive ones are always rejected."""
    signals = materialize(
        text_signals.add_text_signals(_read_texts(spark, data_dir)).drop("text")
    )
    return quality.score_quality(signals, quality.fit_label_model(signals)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "quality",
        "objections",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files in a new directory, read them back and resolve revisit records."""
    folder = folder or f"{create_scratch_folder(spark)}/archives"
    responses = warc.build_http_responses(
        read_corpus_table(spark, data_dir, "pages"), CAPTURED_AT
    )
    warc.write_archives(warc.deduplicate(responses), folder)
    headers = warc.read_archives(spark, folder).selectExpr(
        "page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
    )
    return warc.resolve_revisits(materialize(headers), carry=["payload_bytes"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents and run it on all of them."""
    holdout_expr = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"
    model = language_id.train(
        read_corpus_table(spark, data_dir).filter(f"NOT ({holdout_expr})")
    )
    return language_id.identify(_read_texts(spark, data_dir), model).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "lang_pred",
        "score",
        "to_json(languages) AS languages",
    )


JOBS = (
    token_digests,
    toxicity_scores,
    document_fingerprints,
    removed_repeats,
    near_duplicate_classes,
    deduplicated_lines,
    curriculum_mix,
    quality_verdicts,
    archived_pages,
    document_languages,
)
