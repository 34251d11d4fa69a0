"""MinHash LSH band hashes and exact Jaccard similarity over the word shingles (n-grams) of a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from tillhouse.llm.words import (
    TokenizedTexts,
    assign_ngram_ids,
    hash_strings,
    split_words,
)

# Intersection sizes are accumulated over blocks of the text-by-shingle matrix with at most this many cells.
MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Banding:
    """LSH parameters: `bands` bands of `rows` MinHash values each. Texts that match on a full band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> Banding:
        """Choose the most rows per band, and so the fewest false positives, that achieve `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def _build_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word IDs, shingle start positions and per-text shingle offsets.

    Texts with fewer than `shingle_size` words are padded with an out-of-vocabulary ID.
    """
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    ids = np.full(offsets[-1], len(words.vocabulary), np.int32)
    ids[concat_ranges(offsets[:-1], word_counts)] = words.ids
    shingle_counts = np.diff(offsets) - shingle_size + 1
    return (
        ids,
        concat_ranges(offsets[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def compute_band_hashes(
    texts: pa.Array, shingle_size: int, banding: Banding
) -> np.ndarray:
    """Return a text-by-band matrix of band hashes, each seeded by its band index."""
    words = split_words(texts)
    ids, starts, offsets = _build_shingles(words, shingle_size)
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))[ids]
    shingle_hashes = np.zeros(len(ids) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[pos : pos + len(shingle_hashes)]
        )
    shingle_hashes = mix64(shingle_hashes[starts]).astype(np.uint32)

    seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    band_hashes = np.repeat(seeds[: banding.bands, None], len(texts), axis=1)
    for i, (factor, shift) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
        min_hashes = np.minimum.reduceat(
            shingle_hashes * (factor | np.uint32(1)) + shift, offsets[:-1]
        )
        band_hashes[i // banding.rows] = mix64(
            band_hashes[i // banding.rows] + min_hashes
        )
    return band_hashes.view(np.int64).T


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle IDs as a flat array with offsets. IDs are exact, not hashed."""
    ids, starts, offsets = _build_shingles(split_words(texts), shingle_size)
    packed_pairs = distinct(
        offsets_to_segment_ids(offsets) << 32
        | assign_ngram_ids(ids, starts, shingle_size)
    )
    return packed_pairs & 0xFFFFFFFF, run_offsets(packed_pairs >> 32)


def jaccard_matrix(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarities between the sets indexed by `left` and those indexed by `right`."""
    sizes = np.diff(offsets)
    postings = np.sort(
        shingles[offsets[0] : offsets[-1]] << 32 | offsets_to_segment_ids(offsets)
    )
    doc_freqs = np.diff(run_offsets(postings >> 32))
    text_ids = postings[np.repeat(doc_freqs > 1, doc_freqs)] & 0xFFFFFFFF
    columns = offsets_to_segment_ids(lengths_to_offsets(doc_freqs[doc_freqs > 1]))

    intersection = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        run_offsets(columns // max(MAX_MATRIX_CELLS // len(sizes), 1))
    ):
        block = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        block[text_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection += block[left] @ block[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def paired_jaccard(
    texts: pa.Array, other_texts: pa.Array, shingle_size: int
) -> np.ndarray:
    """Return the row-wise Jaccard similarity of `texts` and `other_texts`.

    `other_texts` must not contain nulls. Each of its distinct values is tokenised only once.
    """
    encoded = other_texts.dictionary_encode()
    shingles, offsets = build_shingle_sets(
        pa.concat_arrays([texts, encoded.dictionary]), shingle_size
    )
    other_ids = len(texts) + encoded.indices.to_numpy().astype(np.int64)
    text_ids = offsets_to_segment_ids(offsets)
    sizes = np.diff(offsets)
    end = offsets[len(texts)]
    is_shared = pc.is_in(
        other_ids[text_ids[:end]] << 32 | shingles[:end],
        pa.array(text_ids[end:] << 32 | shingles[end:]),
    )
    intersection = np.bincount(text_ids[:end], is_shared.to_numpy(False), len(texts))
    return intersection / (sizes[: len(texts)] + sizes[other_ids] - intersection)
