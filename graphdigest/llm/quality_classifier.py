"""Classify text quality by comparing compressed sizes under dictionaries trained on high- and low-quality text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.llm.batches import make_arrow_udf
from graphdigest.llm.columns import let, or_empty
from graphdigest.llm.training import (
    SAMPLE_PER_CLASS,
    Classifier,
    matrix_to_list_array,
    labelled_sample,
    train_dictionary,
)

THRESHOLD = 0.7

_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES = 512

# Added to each denominator so that a difference of a byte or two does not dominate the score of a short text.
_SMOOTHING_BYTES = 128


@dataclass(frozen=True)
class QualitySettings:
    """Size limits for the training sample, the training windows and each dictionary.

    Texts are compressed in windows of ``window_bytes``. Otherwise, back-references within a long text would
    outweigh the effect of the dictionary.
    """

    sample_per_class: int = SAMPLE_PER_CLASS
    training_windows: int = 16_000
    window_bytes: int = 512
    dictionary_bytes: int = 110 << 10


@dataclass(frozen=True)
class Dictionaries:
    """The zstandard dictionaries for low- and high-quality text, and the window size used for compression."""

    bad: bytes
    good: bytes
    window_bytes: int

    def _measure(self, texts: pa.Array) -> pa.Array:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            for dictionary in dictionaries
        ]

        def compute_sizes(text: bytes) -> tuple[int, ...]:
            windows = [
                text[start : start + self.window_bytes]
                for start in range(0, len(text), self.window_bytes)
            ]
            return len(text), *(
                sum(map(len, map(compressor.compress, windows)))
                for compressor in compressors
            )

        raw_size, bad_size, good_size = np.array(
            [compute_sizes(text) for text in texts.to_pylist()], float
        ).T
        scaled_diff = 100 * (bad_size - good_size)
        raw_size = raw_size + _SMOOTHING_BYTES
        compressed_size = bad_size + good_size + _SMOOTHING_BYTES
        return matrix_to_list_array(
            np.column_stack(
                [
                    scaled_diff / raw_size,
                    scaled_diff / compressed_size,
                    _SMOOTHING_BYTES / raw_size,
                ]
            )
        )

    def features(self, spark: SparkSession) -> Column:
        """Return the compressed size difference of ``text`` per raw and per compressed byte, and the smoothing weight."""
        return make_arrow_udf(spark, self._measure, "array<double>")(
            or_empty().cast("binary")
        )


def _learn_dictionary(texts: DataFrame, settings: QualitySettings) -> bytes:
    def split_into_windows(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(settings.window_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, settings.window_bytes)
        )

    windows = texts.select(
        F.explode(let(F.col("text").cast("binary"), split_into_windows)).alias("bytes")
    )
    samples = [
        bytes(row.bytes)
        for row in windows.orderBy(F.xxhash64("bytes"), "bytes").take(
            settings.training_windows
        )
    ]
    return train_dictionary(
        samples,
        settings.training_windows,
        settings.dictionary_bytes,
        _SEGMENT_BYTES,
        _COMPRESSION_LEVEL,
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> Classifier:
    """Train on a bounded sample of documents whose ``doc_id`` has a ``label``: 1 for high quality, 0 for low.

    Both dictionaries are built with zstandard's trainer, regardless of sample size. Scores are calibrated on held-out
    texts, unless a class has only one example. With no negative examples every score is 1; with only negative
    examples every score is 0.
    """
    sample = labelled_sample(docs, labels, settings.sample_per_class)
    if (constant := sample.only_answer(without_labels=1.0)) is not None:
        return Classifier(constant=constant)
    bad_dictionary, good_dictionary = (
        _learn_dictionary(sample.fitting.where(f"label = {label}"), settings)
        for label in (0, 1)
    )
    return Classifier.calibrated(
        Dictionaries(bad_dictionary, good_dictionary, settings.window_bytes), sample
    )


def with_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from the full text and no other column.

    Null or empty text has a size difference of 0 and gets the calibrated score for the shortest texts.
    Duplicate rows are scored independently. An existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def drop_low_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, leaving all columns unchanged.

    Null and empty texts are scored as in ``with_quality``. Duplicate rows are either all kept or all dropped.
    Empty input returns an empty DataFrame.
    """
    return docs.where(model.score(docs.sparkSession) >= threshold)
