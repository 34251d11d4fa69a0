"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, "Classifier Chains", 2009).

Categories are predicted in order, each by a linear model over the text's words and the probabilities of all earlier
categories. Training uses out-of-fold predictions for those probabilities to avoid target leakage, which would make
later models give them more weight than is justified on unseen text.

The chain is fitted on a bounded sample of the labelled rows. Features are counted in Spark, and only the few that can
get a weight are collected to the driver. Scoring reads full texts without a shuffle; tasks receive only the weights.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm import logistic
from tillhouse.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
)
from tillhouse.llm.batches import Columns, annotate, map_slices
from tillhouse.llm.logistic import FeatureBatch, LinearModel
from tillhouse.llm.words import hash_strings, split_words
from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize

# Prefixes of these lengths are features alongside the full word, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

# ASCII punctuation splits words anywhere; these common non-ASCII marks are only trimmed from the ends of a word.
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"

ClassifierChain = dict[str, LinearModel]


def featurize_texts(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> FeatureBatch:
    """Return each text's distinct lowercased words and stems as 32-bit hashes, along with its log word count.

    If `selected_features` is given, all other hashed features are dropped.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(
        to_binary_array(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
            offsets,
        )
    )
    terminated_words = pc.binary_join_element_wise(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION), "", " "
    )
    forms = [
        terminated_words,
        *(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in STEM_LENGTHS
        ),
    ]
    word_features = (
        np.column_stack([hash_strings(form) for form in forms]) >> np.uint64(32)
    ).view(np.int64)
    is_selected = (
        np.ones(word_features.shape, bool)
        if selected_features is None
        else np.isin(word_features.astype(np.int32), selected_features)
    )
    text_word_pairs = distinct(
        (offsets_to_segment_ids(words.offsets) << 32 | words.ids)[
            is_selected.any(axis=1)[words.ids]
        ]
    )
    text_feature_pairs = distinct(
        (
            text_word_pairs[:, None] >> 32 << 32
            | word_features[text_word_pairs & 0xFFFFFFFF]
        )[is_selected[text_word_pairs & 0xFFFFFFFF]]
    )
    offsets = np.searchsorted(text_feature_pairs, np.arange(len(texts) + 1) << 32)
    return FeatureBatch(
        text_feature_pairs.astype(np.int32),
        offsets,
        np.log1p(np.diff(words.offsets))[:, None],
    )


def fit_chain(
    inputs: FeatureBatch, labels: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit one model per category, in order. Labels are 1, 0, or -1 for unknown; `fold_ids` gives each row's fold."""
    chain: ClassifierChain = {}
    for category, label in labels.items():
        is_labelled = label >= 0
        chain[category] = logistic.fit(inputs.take(is_labelled), label[is_labelled] > 0)
        if len(chain) == len(labels):
            break
        out_of_fold = np.zeros(len(fold_ids))
        for fold in np.unique(fold_ids):
            train_mask = is_labelled & (fold_ids != fold)
            model = logistic.fit(inputs.take(train_mask), label[train_mask] > 0)
            out_of_fold[fold_ids == fold] = model.predict(inputs.take(fold_ids == fold))
        inputs = inputs.with_number(out_of_fold)
    return chain


def _with_features(
    sample: DataFrame, selected_features: np.ndarray | None = None
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        inputs = featurize_texts(batch["text"], selected_features)
        yield [
            batch["key"],
            batch["labels"],
            to_list_array(inputs.features, inputs.offsets),
            inputs.numbers[:, 0],
        ]

    return map_slices(
        sample,
        extract_features,
        "key BIGINT, labels ARRAY<INT>, features ARRAY<INT>, length DOUBLE",
    )


def _select_candidate_features(
    sample: DataFrame, num_categories: int, num_folds: int
) -> np.ndarray:
    """Return the features usable by any fit in `fit_chain`. Each fit still selects from its own training rows only."""
    fits = [
        *product(range(num_categories), [num_folds]),
        *product(range(num_categories - 1), range(num_folds)),
    ]
    count_exprs = [
        count_if(
            (col("labels")[category] == label)
            & (pmod("key", lit(num_folds)) != held_out_fold)
        )
        for category, held_out_fold in fits
        for label in (1, 0)
    ]
    class_totals = sample.select(array(*count_exprs)).first()[0]
    features = _with_features(sample).withColumn("feature", explode("features"))
    feature_counts = features.groupBy("feature").agg(array(*count_exprs).alias("rows"))
    predicates = (
        logistic.is_candidate_feature(
            feature_counts.rows[i], feature_counts.rows[i + 1], *class_totals[i : i + 2]
        )
        for i in range(0, len(class_totals), 2)
    )
    return (
        feature_counts.filter(reduce(or_, predicates))
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = 10_000,
    num_folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain on at most `max_training_rows` labelled documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and a 0/1 column for each of `categories`, which sets the chain order. A null label is
    unknown, and conflicting labels for a document resolve to 1. Rows with a null id or text are ignored, and if an id
    has several texts, only the lexicographically smallest is used. Duplicate texts share a fold. A category with no
    positive examples is never predicted.
    """
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    label_array = array(
        *(coalesce(F.max(col(name).cast("int")), lit(-1)) for name in categories)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = labelled.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    sampled_docs = aggregate(
        texts.join(broadcast(sampled_labels), "doc_id"),
        ["doc_id", "labels"],
        text="min(text)",
    )
    sample = materialize(sampled_docs.withColumn("key", xxhash64("text")))
    rows = (
        _with_features(
            sample, _select_candidate_features(sample, len(categories), num_folds)
        )
        .toArrow()
        .sort_by("key")
    )

    features, offsets = flatten_lists(rows["features"].combine_chunks())
    labels_by_category = (
        rows["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
        .T
    )
    inputs = FeatureBatch(
        features.to_numpy(), offsets, rows["length"].to_numpy()[:, None]
    )
    return fit_chain(
        inputs,
        dict(zip(categories, labels_by_category)),
        rows["key"].to_numpy() % num_folds,
    )


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add `<category>_probability` for each category in the chain. It is 0 if the text is null or has no words.

    Duplicate rows get identical scores, empty input gives empty output, and existing columns with an output column's
    name are overwritten.
    """
    model_features = np.concatenate([model.features for model in chain.values()])

    def score_texts(texts: pa.Array) -> Columns:
        inputs = featurize_texts(texts, model_features)
        has_words = inputs.numbers[:, 0] > 0
        for model in chain.values():
            inputs = inputs.with_number(model.predict(inputs) * has_words)
        return list(inputs.numbers.T[1:])

    return annotate(
        docs,
        ["text"],
        score_texts,
        ", ".join(f"{category}_probability DOUBLE" for category in chain),
    )
