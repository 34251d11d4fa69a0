"""Language identification as mixture inference (Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014).

Each language is a distribution over the byte n-grams of words. A text is a sequence of phrases, each drawn from one
language. Expectation-maximisation (EM) estimates the language proportions of each text. Languages are then selected
greedily in descending order of proportion, as long as each improves the log-likelihood by more than a penalty.

Training uses every labelled text. Tasks emit only pre-aggregated counts. Only the model is collected or broadcast,
and it holds `BUCKETS` values for each of at most `MAX_LANGUAGES` languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.batches import Columns, annotate, slice_batches
from tillhouse.llm.words import split_words
from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
PHRASE_WORDS = 6
# Interpolation weight of the all-language background distribution, which covers n-grams unseen in a language.
SMOOTHING_WEIGHT = 0.01
EM_ITERATIONS = 12


@dataclass(frozen=True)
class LanguageModel:
    """The trained `languages` and their log probabilities, with one row per language and one column per bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash buckets of the space-padded words' n-grams and the per-word offsets."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", words, "", " "))
    lengths = np.diff(offsets)
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    ).copy()
    for size in NGRAM_SIZES:
        counts = np.where(lengths > 2, np.maximum(lengths - size + 1, 0), 0)
        ngrams = byte_windows[concat_ranges(offsets[:-1], counts)] & np.uint32(
            (1 << 8 * size) - 1
        )
        yield ngrams * np.uint32(0x9E3779B1) >> np.uint32(
            32 - BUCKET_BITS
        ), lengths_to_offsets(counts)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS))
    for batch in slice_batches(batch.sort_by("lang") for batch in batches):
        for language in batch["lang"].unique().to_pylist():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            for buckets, offsets in _hash_ngrams(_normalize_words(words.vocabulary)):
                totals[language] += np.bincount(
                    buckets, np.repeat(word_counts, np.diff(offsets)), BUCKETS
                )
            _validate_language_count(len(totals))
    for language, counts in totals.items():
        if len(seen := np.flatnonzero(counts)):
            yield pa.record_batch(
                {"lang": [language] * len(seen), "bucket": seen, "grams": counts[seen]}
            )


def _validate_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")


def train(docs: DataFrame) -> LanguageModel:
    """Train on the full `text` of every row with a `lang`. Languages whose texts contain no letters are skipped."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, bucket BIGINT, grams DOUBLE"
    )
    totals = materialize(
        aggregate(partial_counts, ["lang", "bucket"], grams="sum(grams)")
    )
    _validate_language_count(totals.select("lang").distinct().count())

    table = totals.toArrow()
    languages = table["lang"].unique().sort()
    probs = np.zeros((len(languages), BUCKETS))
    probs[
        pc.index_in(table["lang"], languages).to_numpy(), table["bucket"].to_numpy()
    ] = table["grams"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / BUCKETS) / (len(languages) + 1)
    smoothed = (1 - SMOOTHING_WEIGHT) * probs + SMOOTHING_WEIGHT * background
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def _phrase_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return language-by-phrase likelihoods, relative to each phrase's best language, and per-text phrase offsets."""
    words = split_words(texts)
    vocabulary = _normalize_words(words.vocabulary)
    word_scores = np.zeros((len(log_probabilities), len(vocabulary)))
    for buckets, offsets in _hash_ngrams(vocabulary):
        ngram_word_ids = offsets_to_segment_ids(offsets)
        buckets = buckets.astype(np.intp)
        for scores, language_log_probs in zip(word_scores, log_probabilities):
            scores += np.bincount(
                ngram_word_ids, language_log_probs.take(buckets), len(vocabulary)
            )

    has_letters = (pc.binary_length(vocabulary).to_numpy() > 0)[words.ids]
    ids = words.ids[has_letters].astype(np.intp)
    word_offsets = lengths_to_offsets(has_letters)[words.offsets]
    phrase_counts = -(-np.diff(word_offsets) // PHRASE_WORDS)
    starts = np.repeat(word_offsets[:-1], phrase_counts) + PHRASE_WORDS * concat_ranges(
        np.zeros_like(phrase_counts), phrase_counts
    )
    # N-grams of every size cover the same bytes, so their log-likelihoods are averaged rather than summed.
    phrase_scores = np.stack(
        [np.add.reduceat(scores.take(ids), starts) for scores in word_scores]
    ) / len(NGRAM_SIZES)
    return np.exp(
        np.maximum(phrase_scores - phrase_scores.max(axis=0), -50)
    ), lengths_to_offsets(phrase_counts)


def _fit_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture of `allowed` languages with EM, and return the proportions and log-likelihoods."""
    phrase_counts = np.diff(offsets)
    proportions = allowed / allowed.sum(axis=0)
    for _ in range(EM_ITERATIONS if allowed.sum() > len(phrase_counts) else 1):
        joint = np.repeat(proportions, phrase_counts, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        proportions = np.maximum(
            np.add.reduceat(joint, offsets[:-1], axis=1) / phrase_counts,
            1e-30 * allowed,
        )
    return proportions, np.add.reduceat(np.log(marginal), offsets[:-1])


def _select_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return language-by-text proportions for the greedily selected languages and for the unrestricted fit."""
    phrase_counts = np.diff(offsets)
    unrestricted, max_loglik = _fit_mixtures(
        likelihoods, offsets, np.ones((len(likelihoods), len(phrase_counts)), bool)
    )
    ranks = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    selected, loglik = _fit_mixtures(likelihoods, offsets, ranks == 0)
    min_gain = penalty + np.log(phrase_counts) / 2
    active = np.arange(len(phrase_counts))
    for size in range(2, len(likelihoods) + 1):
        active = active[(max_loglik - loglik > min_gain)[active]]
        if not len(active):
            break
        active_likelihoods = likelihoods[
            :, concat_ranges(offsets[active], phrase_counts[active])
        ]
        proportions, new_loglik = _fit_mixtures(
            active_likelihoods,
            lengths_to_offsets(phrase_counts[active]),
            ranks[:, active] < size,
        )
        accepted = new_loglik - loglik[active] > min_gain[active]
        active = active[accepted]
        selected[:, active], loglik[active] = (
            proportions[:, accepted],
            new_loglik[accepted],
        )
    return selected, unrestricted


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add `languages` (a map of selected language to proportion), `lang_pred` (the top language) and its `score`.

    The score is that language's proportion in the unrestricted fit, so it is low for mixed or ambiguous texts.
    Each additional language must improve the log-likelihood by `penalty` plus half the log of the phrase count.
    The only input is the full `text`. If it is null or has no letters, or the model has no languages, the result is
    `und` with score 0 and an empty map. Ties between languages are broken in code point order. Duplicate rows get
    identical results, empty input gives empty output, and existing columns with an output name are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def infer_mixtures(texts: pa.Array) -> Columns:
        best = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        proportions = np.zeros((len(texts), len(labels) - 1))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if len(valid_rows) and len(labels) > 1:
            selected, unrestricted = _select_mixtures(
                *_phrase_likelihoods(texts.take(valid_rows), broadcast_log_probs.value),
                penalty,
            )
            proportions[valid_rows], best[valid_rows] = selected.T, selected.argmax(
                axis=0
            )
            score[valid_rows] = np.minimum(
                unrestricted[best[valid_rows], np.arange(len(valid_rows))], 1
            )
        present = proportions > 0
        offsets = lengths_to_offsets(present.sum(axis=1)).astype(np.int32)
        mixtures = pa.MapArray.from_arrays(
            offsets, labels.take(np.nonzero(present)[1]), proportions[present]
        )
        return [labels.take(best), score, mixtures]

    return annotate(
        docs,
        ["text"],
        infer_mixtures,
        "lang_pred STRING, score DOUBLE, languages MAP<STRING, DOUBLE>",
    )
