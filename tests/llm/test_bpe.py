"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, jobs
from tillhouse.llm.arrays import flatten_bytes

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
]
EDGE_CASE_FRAGMENTS += ["\u00a0", "\u3000", "\u2003"]
EDGE_CASE_FRAGMENTS += [
    "\u0301",
    "Σ",
    "İ",
    "é",
    "à",
    "\x1c",
    "\x85",
    "\u1680",
    "</w>",
    "the",
    "aaa",
    "12",
    "!?",
    "🙂",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Codec.from_file(path), Tokenizer.from_file(str(path))


def expected(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference(both, texts):
    codec, reference = both
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        expected(reference, text) for text in texts
    ]


def test_fragment_offsets_fall_on_token_boundaries(both):
    codec, reference = both
    word = random_text(1, 200).replace(" ", "")
    split_offsets = codec.fragment_offsets(*flatten_bytes(pa.array([word])))[1:]
    assert len(split_offsets) > 10 and set(split_offsets) <= {
        end for _, end in reference.encode(word).offsets
    }


def test_encode_matches_reference_across_unicode_scripts(both):
    codec, reference = both
    code_points = (*range(0x3100), *range(0xA000, 0xAC00), *range(0x10000, 0x12000))
    texts = [f"A{chr(code_point)}b {chr(code_point)}1" for code_point in code_points]
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids


def test_encodes_long_word_without_split_points(both):
    codec, reference = both
    assert codec.encode(pa.array(["ab" * 50_000])).to_pylist() == [
        expected(reference, "ab" * 50_000)[0]
    ]


def test_round_trip_handles_edge_case_rows_and_preserves_columns(spark, both):
    codec, reference = both
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows(250_000))
    ).selectExpr("*", "1 AS token_ids")
    for result_df in (
        bpe.decode(bpe.encode(docs, codec), codec),
        bpe.round_trip(docs, codec),
    ):
        rows = result_df.collect()
        assert len(rows) == len(
            make_edge_case_rows(1)
        ) and preserves_conflicting_columns(rows)
        assert all(
            (row.token_ids, row.decoded) == expected(reference, row.text)
            for row in rows
        )
    assert bpe.round_trip(docs.limit(0), codec).collect() == []


def test_decode_skips_null_and_invalid_token_ids(both):
    codec, reference = both
    token_ids = pa.array([None, [], [500, None, 10**6, -1, 127]], pa.list_(pa.int32()))
    assert codec.decode(token_ids).to_pylist() == ["", "", reference.decode([500, 127])]


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec.from_file(tmp_path / "random.json")


def test_job_reports_digests_of_token_ids_and_decoded_text(spark, corpus_dir, corpus):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )

    def build_expected_row(doc):
        ids, decoded = expected(reference, doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        return doc["doc_id"], len(ids), *digests

    assert sorted(
        map(tuple, jobs.token_digests(spark, corpus_dir).collect()), key=str
    ) == sorted(map(build_expected_row, corpus), key=str)
