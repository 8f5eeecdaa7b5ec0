"""Test base counts and divergence rules against Python and SQL reference implementations."""

import math
from collections import Counter
from statistics import median

import pytest
import regex
from pyspark.sql import functions as F

from graphdigest.llm import queries
from graphdigest.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    char_histogram,
    build_language_references,
)
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_low_quality_text,
    preserves_input_columns,
    make_prose,
    split_words,
)
from tests.support import collect_multiset, frame, collect_tuples


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_jensen_shannon_distance(left_counts, right_counts):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (
        [count / sum(counts) for count in counts]
        for counts in (left_counts, right_counts)
    )
    return math.sqrt(
        entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2
    )


@pytest.fixture(scope="module")
def trusted():
    return [
        (n, make_prose(n, 300, lang), lang, "web")
        for n in range(20)
        for lang in ("en", "de")
    ]


@pytest.fixture(scope="module")
def references(spark, trusted):
    return build_language_references(
        frame(spark, [*trusted, (99, "too few words", "xx", "web")], DOCUMENT_SCHEMA)
    )


def test_counts_match_hand_computed_values(spark, references):
    texts = ["a b c x a b c", "ho ho ho ho", "<b>\n \n \n<b>\n<b> \n<b>", "a b é🎬"]
    counts_df = (
        apply_rules(documents(spark, texts), references)
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert collect_tuples(counts_df) == [
        (7, 7, 0, 0, 6),
        (4, 8, 0, 0, 4),
        (4, 12, 8, 2, 4),
        (2, 5, 0, 0, 0),
    ]
    assert spark.range(1).select(char_histogram(F.lit("Hé 世, 42!🎬"))).first()[0] == [
        2,
        1,
        2,
        2,
        1,
        2,
    ]


def test_word_distance_uses_most_frequent_words_of_language(spark, trusted, references):
    def count_words(texts):
        return Counter(regex.findall(r"\w+", " ".join(texts)))

    text = make_prose(77, 200)
    english_counts = count_words(row[1] for row in trusted if row[2] == "en")
    top_words = sorted(english_counts, key=lambda word: (-english_counts[word], word))[
        :20
    ]
    histograms = [
        [*(c[w] for w in top_words), c.total() - sum(c[w] for w in top_words)]
        for c in (count_words([text]), english_counts)
    ]
    assert apply_rules(
        documents(spark, [text]), references
    ).first().word_distance == pytest.approx(
        reference_jensen_shannon_distance(*histograms)
    )


def test_distances_and_kept_flags_match_reference_implementation(
    spark, trusted, references
):
    def count_char_classes(text):
        predicates = (
            str.islower,
            str.isupper,
            str.isdigit,
            str.isspace,
            ".,".__contains__,
        )
        counts = [sum(map(predicate, text)) for predicate in predicates]
        return [*counts, len(text) - sum(counts)]

    def build_word_histogram(text):
        words = regex.findall(r"\w+", text.lower())
        return [
            *map(words.count, top_words),
            sum(word not in top_words for word in words),
        ]

    def is_within_threshold(histogram, reference, threshold, noise_factor):
        sampling_noise = (len(histogram) - 1) / (8 * math.log(2) * sum(histogram))
        return (
            reference_jensen_shannon_distance(histogram, reference) ** 2
            <= threshold**2 + noise_factor * sampling_noise
        )

    english_texts = [text for _, text, lang, _ in trusted if lang == "en"]
    word_counts = Counter(regex.findall(r"\w+", " ".join(english_texts)))
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:20]
    char_reference = [
        median(
            round(count_char_classes(text)[i] / len(text), 3) for text in english_texts
        )
        for i in range(6)
    ]
    texts = [
        f"{make_prose(n, 200 - 5 * n)} {make_low_quality_text(500 + n, 5 * n)}"
        for n in range(36)
    ]

    rows = sorted(apply_rules(documents(spark, texts), references).collect())

    assert [row.char_distance for row in rows] == pytest.approx(
        [
            reference_jensen_shannon_distance(count_char_classes(t), char_reference)
            for t in texts
        ]
    )
    word_reference = build_word_histogram(" ".join(english_texts))
    expected_kept = [
        is_within_threshold(count_char_classes(text), char_reference, 0.15, 9)
        and is_within_threshold(build_word_histogram(text), word_reference, 0.28, 1.5)
        for text in texts
    ]
    assert [row.kept for row in rows] == expected_kept and 3 < sum(expected_kept) < 33


def test_divergence_rules_reject_low_quality_text_and_skip_ineligible_rows(
    spark, references
):
    cases = [
        (make_prose(50, 55), "en", True),
        (make_prose(51, 3_000, "de"), "de", True),
        (make_prose(52, 300, "de"), "en", False),
        *((make_low_quality_text(seed, 300), "en", False) for seed in range(3)),
        (make_low_quality_text(0, 300), "xx", True),
        (make_low_quality_text(0, 300), None, True),
        (make_prose(53, 49), "en", False),
    ]
    docs = frame(
        spark,
        [(n, text, lang, "web") for n, (text, lang, _) in enumerate(cases)],
        DOCUMENT_SCHEMA,
    )
    rows = sorted(apply_rules(docs, references).collect())
    assert [row.kept for row in rows] == [expected_kept for *_, expected_kept in cases]
    assert [row.base_failed for row in rows] == [False] * 8 + [True]
    assert [row.word_distance for row in rows[6:]] == [None] * 3


def test_handles_edge_case_rows_without_python_udfs(odd_docs, capsys):
    result_df = apply_rules(odd_docs)
    assert collect_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == Counter(
        (row[0], *reference_counts(row[1])) for row in EDGE_CASE_ROWS
    )
    assert preserves_input_columns(
        result_df,
        *COUNT_COLUMNS,
        "base_failed",
        "char_distance",
        "word_distance",
        "kept",
    )
    result_df.where("kept").explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input(no_docs):
    assert apply_rules(no_docs).collect() == []


def test_report_on_sample_data(spark, sample_folder, on_sample_sql):
    rows = collect_tuples(queries.divergence_rules(spark, sample_folder))
    assert Counter(row[:7] for row in rows) == Counter(
        on_sample_sql(queries.BASE_RULE_COUNTS_SQL)
    )
    quality_labels = dict(on_sample_sql("SELECT doc_id, quality = 1 FROM labels"))
    confusion_matrix = Counter(
        (quality_labels[row[0]], row[7])
        for row in rows
        if row[0] in quality_labels and not row[6]
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]
