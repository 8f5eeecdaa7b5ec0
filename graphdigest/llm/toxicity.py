"""Toxicity scoring by compression distance: compare how well two zstandard dictionaries compress a text window.

Toxic text consists mostly of non-toxic words, so dictionaries trained on whole texts differ mostly by chance, and that
noise masks the few words that matter. Three design choices remove it. The toxic dictionary is trained only on short
windows around indicator words, which are far more frequent in toxic texts. The non-toxic dictionary is appended to it,
so non-toxic words compress equally well under both. And every word is hashed to eight bytes, so only whole words match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.llm.batches import make_arrow_udf
from graphdigest.llm.columns import hash_elements, extract_terms
from graphdigest.llm.training import (
    SAMPLE_PER_CLASS,
    Classifier,
    matrix_to_list_array,
    labelled_sample,
    train_dictionary,
)
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.runtime.staging import keep, create_local_dataframe
from graphdigest.runtime.threads import together

THRESHOLD = 0.5

# Number of most toxic windows that contribute to a document's score.
TOP_WINDOWS = 3

# Maximum training windows and dictionary size budget per indicator word.
_WINDOWS_PER_WORD = 16
_BYTES_PER_WORD = 64
_SEGMENT_BYTES = 16

# Padding around a window or dictionary. Without it zstandard would store a window with one short match
# uncompressed, and would not look for matches in the last few bytes.
_LEAD = b"\x01" * 64
_TAIL = b"\x02" * 16
_EDGE = b"\x00" * 16


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for the sample and the dictionaries, and the window size in words.

    A word is a toxicity indicator if toxic texts use it at least ``min_ratio`` times as often as non-toxic ones, with
    a log-likelihood ratio of at least ``min_evidence``. The non-toxic dictionary is trained on ``ordinary_windows``.
    """

    sample_per_class: int = SAMPLE_PER_CLASS
    telling_words: int = 8_192
    ordinary_windows: int = 4_000
    ordinary_bytes: int = 16 << 10
    window_words: int = 32
    min_ratio: float = 20.0
    min_evidence: float = 8.0


def _build_compressor(content: bytes, window_log: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=window_log,
        hash_log=window_log,
        chain_log=window_log,
        search_log=4,
        min_match=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _EDGE + content + _EDGE, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class Dictionaries:
    """The non-toxic and toxic compression dictionaries, and the window size used for scoring."""

    ordinary: bytes
    toxic: bytes
    window_words: int

    def _measure(self, hashed_texts: pa.Array) -> pa.Array:
        window_log = 1 + max(
            14, len(self.ordinary).bit_length(), len(self.toxic).bit_length()
        )
        compress_nontoxic, compress_toxic = (
            _build_compressor(content, window_log).compress
            for content in (self.ordinary, self.toxic)
        )
        features = np.zeros((len(hashed_texts), TOP_WINDOWS + 1))
        for row, word_hashes in zip(
            features, hashed_texts.to_numpy(zero_copy_only=False)
        ):
            data, step = word_hashes.tobytes(), self.window_words * word_hashes.itemsize
            padded = (
                _LEAD + data[start : start + step] + _TAIL
                for start in range(0, len(data), step)
            )
            savings = sorted(
                (
                    len(compress_nontoxic(window)) - len(compress_toxic(window))
                    for window in padded
                ),
                reverse=True,
            )
            row[: min(len(savings), TOP_WINDOWS)] = savings[:TOP_WINDOWS]
            row[-1] = math.log1p(len(savings))
        return matrix_to_list_array(features)

    def features(self, spark: SparkSession) -> Column:
        """Return the toxic dictionary's largest per-window byte savings on ``text``, and the log window count."""
        return make_arrow_udf(spark, self._measure, "array<double>")(
            hash_elements(extract_terms())
        )


def _find_toxic_indicator_words(
    texts: DataFrame, settings: ToxicitySettings
) -> list[int]:
    """Return the hashes of the words most associated with toxic texts. Each near-duplicate group counts once."""
    occurrences = texts.select(
        "label", "family", F.explode(F.array_distinct("words")).alias("word")
    ).distinct()
    count_exprs = (
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(["ordinary", "toxic"])
    )
    counts = keep(occurrences.groupBy("word").agg(*count_exprs))
    totals = dict(
        zip(
            ["ordinary", "toxic"],
            (n or 1 for n in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()),
        )
    )

    def log_likelihood_term(name: str) -> Column:
        expected_count = (
            (F.col("ordinary") + F.col("toxic")) * totals[name] / sum(totals.values())
        )
        return F.coalesce(F.col(name) * F.log(F.col(name) / expected_count), F.lit(0.0))

    llr = log_likelihood_term("toxic") + log_likelihood_term("ordinary")
    meets_min_ratio = (
        F.col("toxic") / totals["toxic"]
        >= settings.min_ratio * F.col("ordinary") / totals["ordinary"]
    )
    indicators = counts.where(meets_min_ratio & (llr >= settings.min_evidence)).orderBy(
        llr.desc(), "word"
    )
    return [row.word for row in indicators.take(settings.telling_words)]


def _sample_windows(windows: DataFrame, count: int) -> list[np.ndarray]:
    shuffled = windows.select("window").orderBy(F.xxhash64("window"), "window")
    return [np.array(row.window, np.int64) for row in shuffled.take(count)]


def _learn_dictionaries(sample: DataFrame, settings: ToxicitySettings) -> Dictionaries:
    texts = keep(
        sample.select("label", "family", hash_elements(extract_terms()).alias("words"))
    )
    width = settings.window_words
    indicators = _find_toxic_indicator_words(texts, settings)
    indicators_df = F.broadcast(
        create_local_dataframe(sample.sparkSession, list(zip(indicators)), "word long")
    )
    context_sql = (
        "(word, at) -> struct(word, slice(words, greatest(at, 1), 3) AS window)"
    )
    contexts = (
        texts.where("label = 1")
        .selectExpr(f"inline(transform(words, {context_sql}))")
        .join(indicators_df, "word")
    )
    sampled_contexts = top_n_per_group(
        contexts.distinct(), ["xxhash64(window)"], _WINDOWS_PER_WORD, per=["word"]
    )
    windows_sql = f"transform(sequence(1, greatest(size(words), 1), {width}), first -> slice(words, first, {width}))"
    toxic_windows = _sample_windows(
        sampled_contexts, _WINDOWS_PER_WORD * settings.telling_words
    )
    nontoxic_windows = _sample_windows(
        texts.where("label = 0").selectExpr(f"explode({windows_sql}) window"),
        settings.ordinary_windows,
    )

    def train_on_windows(windows: list[np.ndarray], max_bytes: int) -> bytes:
        num_samples = max(len(windows), settings.ordinary_windows)
        return train_dictionary(
            [window.tobytes() for window in windows],
            num_samples,
            max_bytes,
            _SEGMENT_BYTES,
        )

    # Context words that only appear next to an indicator word also count as non-toxic.
    context_words = np.array(
        sorted(
            {word for window in toxic_windows for word in window}.difference(indicators)
        ),
        np.int64,
    )
    nontoxic_dict = context_words.tobytes() + train_on_windows(
        nontoxic_windows, settings.ordinary_bytes
    )
    return Dictionaries(
        nontoxic_dict,
        train_on_windows(toxic_windows, 1024 + _BYTES_PER_WORD * len(indicators))
        + nontoxic_dict,
        width,
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> Classifier:
    """Train on a bounded sample of the documents whose ``doc_id`` has a ``label``: 1 for toxic, 0 for non-toxic.

    Thresholds on the byte savings account for text length and are calibrated on held-out texts, unless a class has
    only one. The dictionaries are then retrained on the full sample.
    With no toxic examples every score is 0; with only toxic examples every score is 1.
    """
    sample = labelled_sample(docs, labels, settings.sample_per_class)
    if (constant := sample.only_answer(without_labels=0.0)) is not None:
        return Classifier(constant=constant)
    calibrated_model, final_dictionaries = together(
        docs.sparkSession,
        lambda: Classifier.calibrated(
            _learn_dictionaries(sample.fitting, settings), sample
        ),
        lambda: _learn_dictionaries(sample.texts, settings),
    )
    return replace(calibrated_model, measure=final_dictionaries)


def with_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full text. One toxic passage is enough to score high.

    A null or empty text scores the same as the shortest text on which neither dictionary saves any bytes.
    Duplicate rows are each scored, and an existing ``score`` column is replaced.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def drop_toxic(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, leaving their columns unchanged.

    Null and empty texts are scored as in ``with_toxicity``. Duplicate rows are kept or dropped together, and
    empty input gives empty output.
    """
    return docs.where(model.score(docs.sparkSession) < threshold)
