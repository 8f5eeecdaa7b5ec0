"""Test spot signatures and their pruned similarity join against brute-force implementations."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
import regex

from graphdigest.llm.spot_signatures import (
    SpotSignatureSettings,
    compare_fingerprints,
    fingerprint_classes,
    similar_fingerprints,
    with_fingerprints,
)
from tests.events import recorded
from tests.llm.texts import documents, preserves_input_columns, make_prose
from tests.support import frame, collect_tuples

FINGERPRINT_SCHEMA = "doc_id long, fingerprint string, signatures array<long>"


def reference_signatures(text, settings=SpotSignatureSettings()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(next_words):
        return next_words[settings.distance - 1 :: settings.distance][
            : settings.chain_length
        ]

    def get_content_words_after(pos):
        return [
            word for word in words[pos + 1 : pos + 200] if word not in settings.anchors
        ]

    def build_all_chains(tokens):
        return {
            (word, *build_chain(tokens[pos + 1 : pos + 200]))
            for pos, word in enumerate(tokens)
        }

    anchored = {
        (word, *build_chain(get_content_words_after(pos)))
        for pos, word in enumerate(words)
        if word in settings.anchors
    }
    chains = {signature for signature in anchored if len(signature) > 1}
    if not chains:
        return build_all_chains(words) or ({text} if text else set())
    unanchored_runs = [
        list(run)
        for is_anchor, run in groupby(words, settings.anchors.__contains__)
        if not is_anchor
    ]
    return chains.union(
        *(
            build_all_chains(run)
            for run in unanchored_runs
            if len(run) > 24 or 3 * len(run) >= len(words)
        )
    )


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.fixture(scope="module")
def variants():
    """Synthetic texts, each with variants that drop an increasing fraction of words."""
    rng = Random(8)
    texts = ["", "red green blue", "red green blue pink", "of the", "?!"]
    for seed in range(12):
        words = make_prose(seed, 12 * seed + 15).split()
        texts += [
            " ".join(word for word in words if rng.random() > drop_level / 50)
            for drop_level in range(7)
        ]
    return texts


def test_fingerprint_ignores_menus_case_and_punctuation(spark):
    article = "The cat sat on a warm mat in winter sun"
    texts = [
        article,
        f"Home | Shop | {article.upper()}! Login Imprint",
        article.replace("cat", "dog"),
    ]
    rows = sorted(with_fingerprints(documents(spark, texts)).collect())
    assert len(rows[0].signatures) == len(
        ["the cat sat", "on warm mat", "a warm mat", "in winter sun"]
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


@pytest.mark.parametrize(("length", "lines"), [(4, 1), (25, 20), (400, 1)])
def test_shared_boilerplate_does_not_merge_distinct_bodies_without_anchors(
    spark, length, lines
):
    # Synthetic word lists placed before, after and inside the same synthetic boilerplate.
    bodies = [
        " ".join(f"{kind}{n}" for n in range(length)) for kind in ("fruit", "tool")
    ]
    boilerplate = "The page is for members and\n" * lines
    texts = [
        template.format(body)
        for template in (
            "{}\n" + boilerplate,
            boilerplate + "{}",
            boilerplate + "{} to go",
        )
        for body in bodies
    ]
    fingerprints_df = with_fingerprints(documents(spark, texts))
    classes = dict(
        collect_tuples(
            fingerprint_classes(fingerprints_df).select("doc_id", "class_id")
        )
    )
    assert {classes[n] for n in (0, 2, 4)}.isdisjoint(classes[n] for n in (1, 3, 5))


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureSettings(),
        SpotSignatureSettings(frozenset({"the", "of"}), chain_length=3, distance=2),
    ],
)
def test_similarity_equals_jaccard_index_of_signatures(spark, variants, spots):
    pairs_df = frame(
        spark,
        [*zip(variants, variants[1:]), (None, "")],
        "text string, other_text string",
    )
    for row in compare_fingerprints(
        with_fingerprints(pairs_df, spots), "other", 0.6, spots
    ).collect():
        expected = jaccard(
            reference_signatures(row.text, spots),
            reference_signatures(row.other_text, spots),
        )
        assert (row.near_other, row.matches_other) == (expected, expected >= 0.6)
        assert (row.fingerprint == row.other_fingerprint) == (expected == 1)


@pytest.mark.parametrize(("session", "threshold"), [("spark", 0.8), ("strained", 0.5)])
def test_pruning_keeps_all_similar_pairs(request, variants, session, threshold):
    fingerprints_df = with_fingerprints(
        documents(request.getfixturevalue(session), variants * 2)
    )
    signatures = {
        fingerprint: reference_signatures(text)
        for fingerprint, text in collect_tuples(
            fingerprints_df.select("fingerprint", "text")
        )
    }
    all_pairs = [
        (left, right, jaccard(signatures[left], signatures[right]))
        for left, right in combinations(sorted(signatures), 2)
    ]
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    assert (
        len(expected) > 20
        and sorted(collect_tuples(similar_fingerprints(fingerprints_df, threshold)))
        == expected
    )


def reference_classes(texts, threshold):
    signatures, classes = [reference_signatures(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(signatures[i], signatures[j]) >= threshold:
            min_id, max_id = sorted((classes[i], classes[j]))
            classes = [
                min_id if class_id == max_id else class_id for class_id in classes
            ]
    return [
        (doc_id, class_id, classes.count(class_id))
        for doc_id, class_id in enumerate(classes)
    ]


@pytest.mark.parametrize(("session", "threshold"), [("spark", 0.8), ("strained", 0.6)])
def test_classes_match_brute_force_connected_components(
    request, variants, session, threshold
):
    words = make_prose(40, 600).split()
    excerpts = [" ".join(words[start : start + 300]) for start in range(0, 300, 25)]
    texts = [*variants, *excerpts, None, variants[9]]
    classes_df = fingerprint_classes(
        with_fingerprints(documents(request.getfixturevalue(session), texts)), threshold
    )
    assert sorted(collect_tuples(classes_df.drop("fingerprint"))) == reference_classes(
        texts, threshold
    )


def test_similar_sets_are_linked_when_pivot_matches_neither(spark):
    shared = list(range(10))
    signature_sets = [[*shared, 100], [*shared, 101], [0, 1, 2], list(range(3, 10))]
    fingerprints_df = frame(
        spark,
        [(n, str(n), signatures) for n, signatures in enumerate(signature_sets)],
        FINGERPRINT_SCHEMA,
    )
    assert sorted(
        collect_tuples(
            fingerprint_classes(fingerprints_df).select("doc_id", "class_id")
        )
    ) == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_large_near_duplicate_cluster_avoids_all_pairs_join(spark, tmp_path):
    count = 4_000
    fingerprints_df = spark.range(count).selectExpr(
        "id AS doc_id",
        "string(id) AS fingerprint",
        "array_append(sequence(-20L, -1L), id) AS signatures",
    )
    with recorded(spark, tmp_path) as metrics:
        assert set(
            collect_tuples(
                fingerprint_classes(fingerprints_df).select("class_id", "class_size")
            )
        ) == {(0, count)}
    assert count < sum(metrics.rows_per_task("Join")) < 100 * count


def test_classes_of_edge_case_rows(odd_docs):
    fingerprints_df = with_fingerprints(odd_docs)
    rows = fingerprint_classes(fingerprints_df).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        collect_tuples(fingerprints_df.select("doc_id", "fingerprint"))
    )
    expected = reference_classes(
        [text for (text,) in collect_tuples(odd_docs.select("text"))], 0.8
    )
    assert sorted(row.class_size for row in rows) == sorted(
        size for *_, size in expected
    )


def test_handles_edge_case_rows_without_python_udfs(odd_docs, capsys):
    fingerprints_df = with_fingerprints(odd_docs)
    assert all(
        len(row.signatures) == len(reference_signatures(row.text))
        for row in fingerprints_df.collect()
    )
    assert preserves_input_columns(fingerprints_df, "signatures", "fingerprint")
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input(no_docs):
    assert similar_fingerprints(with_fingerprints(no_docs)).collect() == []
    assert fingerprint_classes(with_fingerprints(no_docs)).collect() == []
