"""Build a tokenised training mix from raw documents using the operators in `tillhouse.llm`.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tillhouse.llm import bpe, jaccard_join, jobs, line_dedup, mixing, toxicity
from tillhouse.llm.documents import unpack_documents
from tillhouse.storage.scratch import materialize


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select `text` and `required_columns`, and pack the row into a `document` struct that operators won't overwrite."""
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("text", *required_columns, passthrough.alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity chain fitted on the labels in `sf_dir`. Null and empty texts are kept."""
    scored_df = toxicity.score(
        _pack_passthrough_columns(docs), jobs.fit_toxicity_chain(spark, sf_dir)
    )
    return unpack_documents(
        scored_df.filter(f"toxic_probability < {jobs.TOXICITY_THRESHOLD}"), text="text"
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and recompute `n_chars` for modified texts.

    Documents that lose all their words are dropped. Originally null or empty texts are kept, as are duplicate rows.
    """
    deduplicated_df = line_dedup.delete_shared_blocks(
        _pack_passthrough_columns(docs, "doc_id")
    )
    column_updates = {"text": "text"}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = (
            "IF(n_lines_removed = 0, document.n_chars, char_length(text))"
        )
    return unpack_documents(
        deduplicated_df.filter(r"n_lines_removed = 0 OR text RLIKE r'\S'"),
        **column_updates,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest `doc_id`. Texts without words form one cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in training order, with source weights cycling through 1, 2 and 3.

    A null source is treated as a regular source. Documents without words are excluded.
    """
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.build_ramp_schedules(sizes))
    return unpack_documents(
        mixing.order_training_documents(
            _pack_passthrough_columns(docs, "doc_id", "source"), plan
        ),
        text="text",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_sha256` (the hash of the decoded text). Null text yields no tokens."""
    return unpack_documents(
        bpe.round_trip(_pack_passthrough_columns(docs), jobs.load_default_codec()),
        text="text",
        token_ids="token_ids",
        n_tokens="CAST(size(token_ids) AS BIGINT)",
        decoded_sha256="sha2(decoded, 256)",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
