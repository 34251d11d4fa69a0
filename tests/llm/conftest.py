"""Corpus data directory fixtures: a sample with edge-case rows appended, and an empty corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import make_edge_case_rows

TABLES = ("documents", "labels", "pages")


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in make_edge_case_rows(5_000)
        ],
        "labels": [
            {"doc_id": None, "toxic": 1},
            {"doc_id": 9000, "toxic": 1},
            {"doc_id": 9005},
            {"doc_id": 9005},
        ],
        "pages": [
            {"page_id": page_id, "html": html}
            for page_id, html in make_edge_case_rows(5_000)
        ],
    }
    for name in TABLES:
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows[name], sample.schema)]
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def empty_corpus_dir(samples, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in TABLES:
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)
