"""Toxicity classification using logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). It greatly reduces the effective
regularization of discriminative n-grams.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    add_columns,
    map_slices,
    sizes_to_offsets,
    iter_strings,
)
from tallyhouse.llm.frames import stored

NGRAM_LENGTHS = (4, 5, 6)
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

_HASH_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)
# Half the G-test critical value for an association between an n-gram and the label, at the 1% significance level.
_MIN_EVIDENCE = 3.3
# N-gram rates are per 1,000 characters, smoothed by adding this many characters to each text's length.
_DAMPING_CHARACTERS = 300


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram after lowercasing the text and collapsing whitespace."""
    code_points = np.frombuffer(
        f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets.append(hashes >> (32 - _HASH_BITS))
    return np.concatenate(buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """A feature index per hash bucket (-1 if unused), and a log-count ratio and weight per feature. Uses 4 to 20 MB."""

    feature_of_bucket: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and values. Each value is sqrt(n-gram rate) times the log-count ratio."""
        ngram_features = self.feature_of_bucket.take(_hash_ngrams(text))
        indices, counts = np.unique(
            ngram_features[ngram_features >= 0], return_counts=True
        )
        return indices, self.ratios[indices] * np.sqrt(
            1000 * counts / (len(text) + _DAMPING_CHARACTERS)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.array(
            [
                self.weights[indices] @ values
                for indices, values in map(self.features, iter_strings(texts))
            ]
        )
        return 0.5 + 0.5 * np.tanh((margins + self.intercept) / 2)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(text, label)`` for up to ``max_rows`` labelled documents, sampled deterministically by ID hash."""
    valid_labels = labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return stored(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id").drop("doc_id"),
        "examples",
    )


def _document_counts(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for text, label in zip(iter_strings(texts), labels.to_pylist()):
        # Fancy indexing increments a repeated index only once, which gives document frequencies.
        counts[label][_hash_ngrams(text)] += 1
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    return [nonempty_buckets, *counts[:, nonempty_buckets]]


def _fit_naive_bayes(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with the label, and their log-count ratios."""
    partial_counts = map_slices(
        examples, _document_counts, "bucket int, clean int, toxic int"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .sum("clean", "toxic")
        .toArrow()
        .sort_by("bucket")
    )
    buckets, *class_counts = (column.to_numpy() for column in totals.columns)
    counts = np.array(class_counts, np.float64)
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_likelihood_ratios = (
        counts * np.log(np.maximum(counts, 1) / (class_shares * counts.sum(axis=0)))
    ).sum(axis=0)
    significant = np.flatnonzero(log_likelihood_ratios >= _MIN_EVIDENCE)
    log_clean, log_toxic = np.log(counts[:, significant] / class_shares + 1)
    return buckets[significant], log_toxic - log_clean


def _sparse_vectors(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    indices, values = zip(*map(model.features, iter_strings(texts)))
    offsets = pa.array(sizes_to_offsets([len(row) for row in indices]), pa.int32())
    type_field, size_field, *list_fields = fields = list(to_arrow_type(VectorUDT()))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, np.concatenate(rows), field.type)
        for rows, field in zip([indices, values], list_fields)
    )
    header = pa.array([0] * len(texts), type_field.type), pa.array(
        [len(model.ratios)] * len(texts), size_field.type
    )
    return pa.StructArray.from_arrays([*header, *list_arrays], fields=fields)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    l2_penalty: float = 2.0,
) -> ToxicityModel:
    """Train on up to ``max_rows`` labelled documents. ``labels`` has ``(doc_id, toxic)`` rows, with ``toxic`` 0 or 1.

    Every n-gram that passes a G-test for association with the label becomes a feature; only the hash space limits the
    feature count. Invalid or null labels and null IDs are ignored, and duplicate labels resolve to the maximum. If a
    class is missing or no n-gram is significant, the model predicts the smoothed fraction of toxic examples for every
    text: 0.1 if the training set is empty.
    """
    examples = _sample_training_examples(docs, labels, max_rows)
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    buckets, ratios = _fit_naive_bayes(examples)
    feature_of_bucket = np.full(1 << _HASH_BITS, -1, np.int32)
    feature_of_bucket[buckets] = np.arange(len(buckets))
    model = ToxicityModel(
        feature_of_bucket,
        ratios,
        np.zeros(len(ratios)),
        np.log((n_toxic + 1) / (n_examples - n_toxic + 9)),
    )
    if not len(ratios):
        return model
    schema = StructType().add("features", VectorUDT()).add("label", "integer")
    vectors = map_slices(
        examples, lambda texts, label: [_sparse_vectors(model, texts), label], schema
    )
    estimator = LogisticRegression(
        regParam=l2_penalty / n_examples, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(stored(vectors, "vectors"))
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full text, so identical texts get identical scores. A null or empty text has no
    features and is scored from the intercept alone. Output columns overwrite existing columns of the same name.
    """
    scored = add_columns(
        docs, ["text"], lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
