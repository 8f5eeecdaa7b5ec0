"""Shared classifier utilities: bounded sampling of labelled texts, dictionary training, and calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.llm.columns import let, or_empty, extract_terms, map_sliding_windows
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.staging import keep, create_local_dataframe, stage_parts

# Maximum number of labelled documents per class used to train a classifier.
SAMPLE_PER_CLASS = 6_000

# One in this many near-duplicate groups per class is held out of dictionary training for score calibration.
CALIBRATION_FOLDS = 3

_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Sample:
    """Sampled rows (``doc_id``, ``label``, ``text``, ``family``) and the valid label counts for classes 0 and 1."""

    texts: DataFrame
    fitting: DataFrame
    calibration: DataFrame
    class_sizes: tuple[int, int]

    def only_answer(self, without_labels: float) -> float | None:
        """Return the constant score to predict if a class has no examples, otherwise None."""
        if all(self.class_sizes):
            return None
        return (
            float(self.class_sizes[1] > 0) if any(self.class_sizes) else without_labels
        )


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> Sample:
    """Sample at most ``per_class`` documents per ``label``, by the hash of their ids.

    A label is valid if it is 0 or 1, matches a document and has no conflicting label. Every sampled document is used.
    Texts with the same minimum word-trigram hash, such as duplicates and most near-duplicates, form a group
    (``family``) that stays on one side of the training/calibration split. The split is stratified by class; a class
    with a single group appears on both sides.
    """
    binary_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_ranges.where("label = highest").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    classes = stage_parts(valid_labels.drop("highest"), "label = 0", "label = 1")
    sampled = union_all(
        *(
            part.frame.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
            for part in classes
        )
    )

    texts = docs.select("doc_id", or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    min_hash = let(
        extract_terms(),
        lambda terms: F.array_min(
            map_sliding_windows(terms, 3, lambda trigram, _: F.xxhash64(*trigram))
        ),
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    texts = keep(
        deduplicated.withColumn(
            "family", F.xxhash64(F.coalesce(min_hash, F.xxhash64("text")))
        )
    )
    all_groups = sorted(texts.select("label", "family").distinct().collect())
    groups_by_class = [
        [group for group in all_groups if group.label == label] for label in (0, 1)
    ]
    calibration_groups = [groups[::CALIBRATION_FOLDS] for groups in groups_by_class]
    train_groups = [
        set(groups).difference(held_out) or groups
        for groups, held_out in zip(groups_by_class, calibration_groups)
    ]

    def select_split(split: Sequence[Sequence]) -> DataFrame:
        split_keys = create_local_dataframe(
            docs.sparkSession, [*split[0], *split[1]], "label int, family long"
        )
        return texts.join(F.broadcast(split_keys), ["label", "family"], "semi")

    return Sample(
        texts,
        select_split(train_groups),
        select_split(calibration_groups),
        (classes[0].rows, classes[1].rows),
    )


def train_dictionary(
    windows: Sequence[bytes],
    num_samples: int,
    max_bytes: int,
    segment_bytes: int,
    level: int = 3,
) -> bytes:
    """Train a zstandard dictionary of at most ``max_bytes`` from segments of the windows.

    The trainer fails on too few samples, so the windows are cycled to give exactly ``num_samples``.
    """
    samples = list(
        islice(cycle([window for window in windows if window] or [b"\n"]), num_samples)
    )
    return zstandard.train_dictionary(
        max_bytes, samples, k=segment_bytes, d=8, split_point=1.0, level=level
    ).as_bytes()


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method with a small L2 penalty; return intercept and slopes."""
    design = np.column_stack([np.ones(len(features)), features])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY / 2 * coefs @ coefs
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefs


class FeatureExtractor(Protocol):
    """The interface that calibration requires of a trained model."""

    def features(self, spark: SparkSession) -> Column:
        """Return an array of numeric features for the ``text`` column."""


@dataclass(frozen=True)
class Classifier:
    """A feature extractor with calibration coefficients, or a ``constant`` score if a class had no examples."""

    measure: FeatureExtractor | None = None
    coefficients: tuple[float, ...] = ()
    constant: float = 0.0

    @classmethod
    def calibrated(cls, extractor: FeatureExtractor, sample: Sample) -> Classifier:
        """Fit a logistic regression on the calibration split, reweighted to the original class proportions."""
        features = extractor.features(sample.calibration.sparkSession).alias("features")
        table = (
            sample.calibration.select("doc_id", "label", features)
            .toArrow()
            .sort_by("doc_id")
        )
        labels = table["label"].to_numpy()
        class_weights = (
            np.array(sample.class_sizes)
            / sum(sample.class_sizes)
            * len(labels)
            / np.bincount(labels)
        )
        coefficients = fit_logistic(
            np.array(table["features"].to_pylist()), labels, class_weights[labels]
        )
        return cls(extractor, tuple(coefficients.tolist()))

    def score(self, spark: SparkSession) -> Column:
        """Return the predicted probability of label 1 for the ``text`` column."""
        if self.measure is None:
            return F.lit(self.constant)
        (intercept, *slopes), features = self.coefficients, self.measure.features(spark)
        return 1 / (
            1
            + F.exp(
                -sum(
                    (slope * features[i] for i, slope in enumerate(slopes)),
                    F.lit(intercept),
                )
            )
        )
