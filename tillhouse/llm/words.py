"""Tokenization of text batches. Words are delimited by spaces, tabs and ASCII line or page breaks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Spark SQL expression that counts the words in the `text` column.
WORD_COUNT = r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS BIGINT)"


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens, dictionary-encoded as `ids` into `vocabulary` so each distinct token is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text on ASCII whitespace. Null texts produce no tokens."""
    data, text_offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    after_boundary = np.concatenate(([True], space_mask))
    after_boundary[text_offsets] = True
    before_boundary = np.concatenate((space_mask, [True]))
    before_boundary[text_offsets] = True
    starts = np.flatnonzero(~space_mask & after_boundary[:-1])
    ends = np.flatnonzero(~space_mask & before_boundary[1:]) + 1
    encoded = to_binary_array(
        data[~space_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its (position, byte) hashes. Deterministic across tasks."""
    data, offsets = flatten_bytes(strings)
    positions = concat_ranges(np.ones(len(strings), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((positions << np.uint64(8) | data) * np.uint64(0x9E3779B97F4A7C15)),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def assign_ngram_ids(
    token_ids: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Assign dense IDs to the n-grams beginning at `starts`. Two n-grams share an ID if and only if they are equal."""
    if not len(starts):
        return np.zeros(0, np.int64)
    ngrams = sliding_window_view(token_ids, ngram_size)[starts]
    ngram_bytes = to_binary_array(
        ngrams.view(np.uint8).ravel(),
        np.arange(len(starts) + 1) * ngram_size * token_ids.itemsize,
    )
    return ngram_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
