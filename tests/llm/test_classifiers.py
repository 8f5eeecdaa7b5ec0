"""Tests for the compression-based toxicity and quality classifiers on held-out data."""

import re
import zlib
from itertools import batched

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from graphdigest.llm import queries
from graphdigest.llm.quality_classifier import (
    drop_low_quality,
    train_quality,
    with_quality,
)
from graphdigest.llm.toxicity import (
    _LEAD,
    _TAIL,
    _build_compressor,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from graphdigest.llm.training import fit_logistic, labelled_sample
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_low_quality_text,
    preserves_input_columns,
    make_prose,
    add_insults,
    write_corpus,
)
from tests.support import collect_multiset, frame, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        (
            make_prose(n, 20 + n)
            if n % 4
            else add_insults(make_prose(n, 20 + n), n, 1 + n // 60)
        )
        for n in range(300)
    ]
    return train_toxicity(
        documents(spark, texts),
        frame(spark, [(n, int(n % 4 == 0)) for n in range(300)], LABEL_SCHEMA),
    )


@pytest.fixture(scope="module")
def quality(spark):
    texts = [
        make_prose(n, 20 + 2 * n) if n % 4 else make_low_quality_text(n, 20 + n)
        for n in range(300)
    ]
    return train_quality(
        documents(spark, texts),
        frame(spark, [(n, int(n % 4 > 0)) for n in range(300)], LABEL_SCHEMA),
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, toxicity):
    clean = [make_prose(1000, 20_000), make_prose(1001, 8), "loaf of bread", ""]
    toxic = [f"{clean[0]} {add_insults(make_prose(1002, 60), 1, 4)}", "OAF!"]
    filtered_df = drop_toxic(documents(spark, clean + toxic), toxicity)
    assert sorted(
        text for (text,) in collect_tuples(filtered_df.select("text"))
    ) == sorted(clean)


def test_drops_low_quality_text_and_keeps_prose(spark, quality):
    good = [make_prose(1000 + n, 40 * 3**n) for n in range(6)]
    bad = [make_low_quality_text(1000 + n, 40 * 3**n) for n in range(6)]
    filtered_df = drop_low_quality(documents(spark, good + bad), quality)
    assert sorted(
        doc_id for (doc_id,) in collect_tuples(filtered_df.select("doc_id"))
    ) == list(range(6))


@pytest.mark.parametrize(
    ("model", "score"), [("toxicity", with_toxicity), ("quality", with_quality)]
)
def test_score_depends_only_on_text(request, odd_docs, no_docs, model, score):
    scored_df = score(odd_docs, request.getfixturevalue(model))
    rows = [
        (text or "", value)
        for text, value in collect_tuples(scored_df.select("text", "score"))
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in rows
    )
    assert len(set(rows)) == len(dict(rows))
    assert preserves_input_columns(scored_df, "score")
    assert score(no_docs, request.getfixturevalue(model)).collect() == []


@pytest.mark.parametrize(
    ("train", "score"), [(train_toxicity, with_toxicity), (train_quality, with_quality)]
)
def test_trains_on_edge_case_rows(odd_docs, train, score):
    labels = frame(
        odd_docs.sparkSession,
        [(1, 0), (1, 0), (2, 1), (3, 1), (None, 1), (5, None), (6, 0)],
        LABEL_SCHEMA,
    )
    assert all(
        0 <= value <= 1
        for (value,) in collect_tuples(
            score(odd_docs, train(odd_docs, labels)).select("score")
        )
    )


def test_keeps_all_documents_when_trained_without_labels(spark, no_docs):
    docs = documents(spark, ["some text"])
    labels = frame(spark, [], LABEL_SCHEMA)
    assert drop_toxic(docs, train_toxicity(no_docs, labels)).count() == 1
    assert drop_low_quality(docs, train_quality(docs, labels)).count() == 1


def test_sample_is_capped_skips_conflicting_labels_and_keeps_duplicates_in_one_split(
    spark,
):
    docs = documents(
        spark,
        [make_prose(n, 30) for n in range(42)]
        + [make_prose(99, 30)] * 5
        + ["disputed"],
    )
    labels = [(n, int(n >= 40)) for n in range(48)] + [(47, 0), (404, 1), (0, 7)]
    sample = labelled_sample(docs, frame(spark, labels, LABEL_SCHEMA), per_class=10)
    splits = [
        dict(collect_tuples(split.select("doc_id", "label")))
        for split in (sample.fitting, sample.calibration)
    ]
    assert sorted([*splits[0].values(), *splits[1].values()]) == [0] * 10 + [
        1
    ] * 7 and sample.class_sizes == (40, 7)
    assert all(set(split.values()) == {0, 1} for split in splits)
    assert any(split.keys() >= set(range(42, 47)) for split in splits)


def test_trains_both_quality_dictionaries_with_one_text_per_class(spark):
    docs = documents(spark, [make_low_quality_text(0, 9), make_prose(1, 9)])
    labels = frame(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    featurizer = train_quality(docs, labels).measure
    assert all(
        zstandard.ZstdCompressionDict(dict_data).dict_id()
        for dict_data in (featurizer.bad, featurizer.good)
    )


def assert_scores(spark, model, score_fn, feature_fn):
    texts = [
        make_prose(2000, 900),
        add_insults(make_prose(2001, 200), 1, 1),
        make_low_quality_text(2002, 30),
        "Oaf",
        "",
    ]
    logits = [
        model.coefficients[0] + np.dot(model.coefficients[1:], feature_fn(text))
        for text in texts
    ]
    actual = [
        value
        for _, value in sorted(
            collect_tuples(
                score_fn(documents(spark, texts), model).select("doc_id", "score")
            )
        )
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array(logits))), rel=1e-9)


def test_toxicity_scores_match_compressed_window_features(spark, toxicity):
    featurizer = toxicity.measure
    window_log = max(14, len(toxicity.measure.toxic).bit_length()) + 1
    baseline = _build_compressor(featurizer.ordinary, window_log)
    toxic = _build_compressor(featurizer.toxic, window_log)

    def extract_features(text):
        word_hashes = [
            xxhash.xxh64_digest(word, 42)[::-1]
            for word in re.findall(r"\w+", text.lower())
        ]
        windows = [
            _LEAD + b"".join(window) + _TAIL for window in batched(word_hashes, 32)
        ]
        size_deltas = sorted(
            len(toxic.compress(window)) - len(baseline.compress(window))
            for window in windows
        )
        return [
            *(-delta for delta in (size_deltas + [0] * 3)[:3]),
            np.log1p(len(windows)),
        ]

    assert len(featurizer.toxic) > len(featurizer.ordinary) > 10_000
    assert_scores(spark, toxicity, with_toxicity, extract_features)


def test_quality_scores_match_compressed_size_features(spark, quality):
    def get_compressed_size(text, dict_data):
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dict_data), write_dict_id=False
        )
        return sum(
            len(compressor.compress(bytes(window)))
            for window in batched(text.encode(), 512)
        )

    def extract_features(text):
        bad_size = get_compressed_size(text, quality.measure.bad)
        good_size = get_compressed_size(text, quality.measure.good)
        smoothed_size = len(text.encode()) + 128
        return [
            100 * (bad_size - good_size) / smoothed_size,
            100 * (bad_size - good_size) / (bad_size + good_size + 128),
            128 / smoothed_size,
        ]

    assert_scores(spark, quality, with_quality, extract_features)


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))
    assert fit_logistic(features, labels, np.ones(20_000)) == pytest.approx(
        [-1, 2, 0], abs=0.1
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, make_prose(n, 30), "en", "web") for n in range(60)]
    id_hashes = {n: zlib.crc32(str(n).encode()) for n in range(60)}
    input_dir = write_corpus(
        tmp_path,
        rows,
        [(n, int(h % 4 != 2), int(h % 5 == 0)) for n, h in id_hashes.items()],
    )
    assert set(collect_multiset(queries.toxicity_scores(spark, input_dir))) == {
        (n, h % 5 == 0, 0.0, 0) for n, h in id_hashes.items()
    }
    assert set(collect_multiset(queries.quality_scores(spark, input_dir))) == {
        (n, h % 4 == 2, 1.0, 1) for n, h in id_hashes.items()
    }


@pytest.mark.parametrize(
    ("report", "kind", "least_found"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, data_dir, report, kind, least_found):
    labels = {
        row["doc_id"]: row[kind]
        for row in pq.read_table(data_dir / "sf0.1/labels.parquet").to_pylist()
    }
    predictions = [
        row
        for row in report(spark, str(data_dir / "sf0.1")).collect()
        if row.held_out and row.doc_id in labels
    ]
    false_positive_rate, recall = (
        np.mean([row.predicted for row in predictions if labels[row.doc_id] == label])
        for label in (0, 1)
    )
    assert false_positive_rate < 0.04 and recall > least_found
