"""Byte-pair encoding (BPE) and decoding, vectorized by splitting at guaranteed token boundaries.

A merge can only join two bytes that are adjacent in some vocabulary token. Any other byte pair is a token boundary
regardless of context. Texts are split at these boundaries, each fragment is merged independently, and the ids are
concatenated. Fragments are short, so a whole batch of texts can be merged in a few vectorized steps.

No shuffle is needed, and only the vocabulary is sent to the tasks.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.batches import Columns, annotate
from tillhouse.llm.pretokenizer import CHAR_TO_BYTE, Pretokenizer

# Each vectorized step applies one merge per fragment. Longer fragments use a heap instead, to stay O(n log n).
MAX_VECTORIZED_FRAGMENT_LENGTH = 128

_MERGED_SENTINEL = -1


def _validate_tokenizer_spec(spec: dict) -> None:
    model, added = spec["model"], spec["added_tokens"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("normalized", "single_word", "lstrip", "rstrip")
        if any(token[name] for token in added)
    ]
    unsupported += [
        f"the token {token['content']!r}"
        for token in added
        if re.search(r"\s", token["content"])
    ]
    unsupported += [
        part["type"]
        for part in (model, spec["decoder"])
        if part and part["type"] not in ("BPE", "ByteLevel")
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )


class Codec:
    """A byte-level BPE tokenizer built from a spec in the Hugging Face tokenizers JSON format."""

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        self._pretokenizer = Pretokenizer(spec)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._last_byte_ids = np.array([vocab[char + word_suffix] for char in alphabet])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._pairs_by_rank = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        token_bytes = {token: bytes(map(CHAR_TO_BYTE.get, token)) for token in vocab}
        self._joinable = np.zeros((256, 256), bool)
        for pair in {
            pair
            for data in token_bytes.values()
            for pair in pairwise(data.removesuffix(word_suffix.encode()))
        }:
            self._joinable[pair] = True

        id_to_bytes = {
            idx: token_bytes[token] if spec["decoder"] else token.encode()
            for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in self._special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._separator = b"" if spec["decoder"] else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> Codec:
        """Load the tokenizer from a local file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def fragment_offsets(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the piece offsets plus a boundary between any two bytes that are never adjacent in a token."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[piece_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or one past the last rank if the pair has no merge rule."""
        ranks = self._pairs_by_rank.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._merged_ids), ranks)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge fragments of `ids` in place. Each step applies each fragment's lowest-rank merge, leftmost on ties."""
        no_merge = len(self._merged_ids)
        positions = concat_ranges(starts, lengths)
        ranks = self._ranks(ids[positions], ids.take(positions + 1, mode="clip"))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge
            left = best[has_merge] & 0xFFFFFFFF
            merged = self._merged_ids[ranks[left]]
            ranks[left - 1] = self._ranks(ids[positions[left - 1]], merged)
            ranks[left] = self._ranks(
                merged, ids[positions.take(left + 2, mode="clip")]
            )
            ids[positions[left]], ids[positions[left + 1]] = merged, _MERGED_SENTINEL
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs_by_rank.tolist())}

    def _merge_long(self, ids: np.ndarray) -> None:
        """Merge one fragment in place, using a linked list and a min-heap of candidate merges."""
        tokens = [*ids.tolist(), _MERGED_SENTINEL]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap: list[tuple[int, int, int]] = []

        def pair_at(pos: int) -> int:
            return tokens[pos] << 32 | tokens[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := pair_at(pos)) in self._rank_of_pair:
                heapq.heappush(heap, (self._rank_of_pair[pair], pos, pair))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if pair_at(left) == pair:
                right = next_pos[left]
                tokens[left], tokens[right] = (
                    int(self._merged_ids[rank]),
                    _MERGED_SENTINEL,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        ids[:] = tokens[:-1]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        boundaries = self.fragment_offsets(data, offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_short = lengths <= MAX_VECTORIZED_FRAGMENT_LENGTH
        self._merge_short(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            self._merge_long(ids[start : start + length])
        is_token = ids != _MERGED_SENTINEL
        return to_list_array(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunks = [pa.array([], pa.string())]
        piece_count = 0
        text_offsets = [0]
        special_positions, special_ids = [], []
        for text in texts.fill_null("").to_numpy(False):
            for part in self._special_pattern.split(text):
                if part in self._special_ids:
                    special_positions.append(piece_count)
                    special_ids.append(self._special_ids[part])
                    continue
                for chunk in self._pretokenizer.pieces(part):
                    chunks.append(chunk)
                    piece_count += len(chunk)
            text_offsets.append(piece_count + len(special_ids))

        pieces = pa.concat_arrays(chunks).dictionary_encode()
        special_tokens = to_list_array(
            np.array(special_ids, np.int32), np.arange(len(special_ids) + 1)
        )
        encoded = pa.concat_arrays(
            [self._encode_pieces(pieces.dictionary), special_tokens]
        )
        indices = np.insert(
            pieces.indices.to_numpy(),
            special_positions,
            range(len(pieces.dictionary), len(encoded)),
        )
        ids, offsets = flatten_lists(encoded.take(indices))
        return to_list_array(ids, offsets[text_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        joined = pc.binary_join(
            to_list_array(
                self._spellings.take(ids[in_vocab]),
                lengths_to_offsets(in_vocab)[offsets],
            ),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize `text` into `token_ids`, without extra tokens, truncation or padding. Null text gives an empty list.

    Special token strings in the text map to their ids. Each row is encoded independently, including duplicates, and
    empty input gives empty output. An existing `token_ids` column is replaced; other columns are preserved.
    """

    def encode_texts(texts: pa.Array) -> Columns:
        return [codec.encode(texts)]

    return annotate(docs, ["text"], encode_texts, "token_ids ARRAY<INT>")


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens. A null list gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. If the tokenizer declares no
    decoder, the raw vocabulary tokens are joined with spaces.
    """

    def decode_ids(id_lists: pa.Array) -> Columns:
        return [codec.decode(id_lists)]

    return annotate(df, ["token_ids"], decode_ids, "decoded STRING")


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        id_lists = codec.encode(texts)
        return [id_lists, codec.decode(id_lists)]

    return annotate(
        docs, ["text"], encode_and_decode, "token_ids ARRAY<INT>, decoded STRING"
    )
