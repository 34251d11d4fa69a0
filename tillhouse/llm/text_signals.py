"""Language-agnostic text statistics used as inputs to the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    distinct,
    flatten_bytes,
    flatten_lists,
    offsets_to_segment_ids,
    concat_ranges,
    sums,
)
from tillhouse.llm.batches import Columns, annotate
from tillhouse.llm.words import TokenizedTexts, assign_ngram_ids, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

SIGNALS = {
    "n_words": "runs of anything but spaces, tabs and ASCII line or page breaks",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among `SYMBOLS`",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of two characters or more whose letters are all capitals",
    "n_exclaimed_words": "words that end in an exclamation mark",
    "n_short_words": "words of one to three letters, as most function words are",
    "n_distinct_words": "different words",
    "n_stutters": "words equal to the word before them",
    "n_repeat_words": "words in a run of `REPEAT_WINDOW` words that the text has twice or more, the first included",
    "n_lines": "lines, split at line feeds, that hold a word",
    "n_dup_lines": "those of them that equal an earlier line",
}


def _compute_word_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    data, offsets = flatten_bytes(vocabulary)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    vocabulary_signals = {
        "word_chars": word_lengths,
        "n_symbols": sums(np.isin(data, list(SYMBOLS)), offsets),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL").to_numpy(False),
        "n_upper_words": pc.utf8_is_upper(vocabulary).to_numpy(False)
        & (word_lengths > 1),
        "n_exclaimed_words": pc.ends_with(vocabulary, "!").to_numpy(False),
        "n_short_words": pc.utf8_is_alpha(vocabulary).to_numpy(False)
        & (word_lengths <= 3),
    }
    return {
        name: sums(values[words.ids], words.offsets)
        for name, values in vocabulary_signals.items()
    }


def _compute_repetition_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_idx = offsets_to_segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    text_word_pairs = pa.array(text_idx << 32 | words.ids).dictionary_encode()
    ids = text_word_pairs.indices.to_numpy()

    # An n-gram can only be a duplicate if each of its words occurs at least twice in the text.
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(word_counts - REPEAT_WINDOW + 1, 0)
    )
    singleton_cumsum = np.append(0, np.cumsum(np.bincount(ids)[ids] == 1))
    starts = starts[
        singleton_cumsum[starts + REPEAT_WINDOW] == singleton_cumsum[starts]
    ]
    ngram_ids = assign_ngram_ids(ids, starts, REPEAT_WINDOW)
    duplicate_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_duplicate_ngram = np.zeros(len(ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_duplicate_ngram[duplicate_starts + offset] = True
    return {
        "n_words": word_counts,
        "n_distinct_words": np.bincount(
            text_word_pairs.dictionary.to_numpy() >> 32, minlength=len(word_counts)
        ),
        "n_stutters": np.bincount(
            text_idx[1:][ids[1:] == ids[:-1]], minlength=len(word_counts)
        ),
        "n_repeat_words": sums(in_duplicate_ngram, words.offsets),
    }


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(False)
    distinct_lines = distinct(
        (
            offsets_to_segment_ids(offsets) << 32
            | lines.dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    line_counts = sums(has_word, offsets)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(distinct_lines >> 32, minlength=len(texts)),
    }


def _measure_texts(texts: pa.Array) -> Columns:
    words = split_words(texts)
    signals = (
        _compute_word_signals(words)
        | _compute_repetition_signals(words)
        | _compute_line_signals(texts)
    )
    return [signals[name] for name in SIGNALS]


def add_text_signals(docs: DataFrame) -> DataFrame:
    """Add a column per entry in `SIGNALS`, counted exactly over the full `text`. All are 0 for null or empty text."""
    return annotate(
        docs, ["text"], _measure_texts, ", ".join(f"{name} BIGINT" for name in SIGNALS)
    )
