"""Test the MinHash LSH Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from graphdigest.llm import queries
from graphdigest.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
)
from graphdigest.llm.minhash import Banding, band_hashes
from tests.events import recorded
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_input_columns,
    make_prose,
    split_words,
)
from tests.support import collect_multiset


def brute_force_jaccard_join(rows, ngram=5, threshold=0.8):
    """Compute the expected join result by comparing all pairs of (id, text, ...) rows."""
    word_lists = [split_words(row[1]) for row in rows]
    shingles = [
        {
            tuple(words[pos : pos + ngram])
            for pos in range(max(len(words) - ngram + 1, 1))
        }
        for words in word_lists
    ]
    link_counts = Counter()
    classes = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if min(len(shingles[i]), len(shingles[j])) >= 0.99 * threshold * max(
            len(shingles[i]), len(shingles[j])
        ):
            overlap = len(shingles[i] & shingles[j])
            if overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold:
                link_counts.update((i, j))
                for member in (merged := classes[i] | classes[j]):
                    classes[member] = merged
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in classes
    ]
    return Counter(
        (row[0], class_ids[n], len(classes[n]), link_counts[n])
        for n, row in enumerate(rows)
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Synthetic duplicates, near-duplicates above and below the threshold, sliding windows and a shared passage."""
    rng, words = Random(6), make_prose(1, 600).split()
    return [
        *[make_prose(2, 40)] * 60,
        *(apply_random_edits(make_prose(3, 150), rng, i % 5) for i in range(90)),
        *(" ".join(words[start : start + 100]) for start in range(0, 400, 8)),
        *(f"{make_prose(4, 80)} {make_prose(100 + i, 5 + i)}" for i in range(40)),
        "a b c d e f g h",
        "a b c d e f g h i",
        "a\tb  c\nd e f g h ",
        "too short",
        "too short too",
    ]


def test_banding_meets_target_recall_with_max_rows_per_band():
    banding = JoinSettings().banding
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    assert Banding(256 // (banding.rows + 1), banding.rows + 1).recall(0.8) < 0.9999
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theory():
    banding = Banding(30, 6)
    word_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, (500, 104))
    full_bands, prefix_bands = (
        np.array(
            band_hashes(banding, 5, pa.array(list(word_hashes[:, :n]))).to_pylist()
        )
        for n in (104, 84)
    )
    assert (full_bands == prefix_bands).mean() == pytest.approx(0.8**6, rel=0.05)
    assert (full_bands == prefix_bands).any(axis=1).all()


@pytest.mark.parametrize(
    ("session", "block_texts"), [("spark", 2048), ("strained", 16)]
)
def test_classes_and_link_counts_are_independent_of_block_size(
    request, monkeypatch, crowded, session, block_texts
):
    monkeypatch.setattr(
        "graphdigest.llm.jaccard_join.BLOCKS_PER_LIST", block_texts // 8
    )
    result_df = jaccard_join(
        documents(request.getfixturevalue(session), crowded),
        JoinSettings(block_texts=block_texts),
    )
    assert collect_multiset(result_df) == brute_force_jaccard_join(
        list(enumerate(crowded))
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_multiset(jaccard_join(odd_docs)) == brute_force_jaccard_join(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_class(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    expected = {row[:2] for row in EDGE_CASE_ROWS if split_words(row[1])} | {(2, None)}
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)
    assert preserves_input_columns(deduped_df)


def test_preclustering_large_buckets_keeps_same_documents(spark, crowded):
    deduped_df = drop_near_duplicates(
        documents(spark, crowded), JoinSettings(block_texts=16)
    )
    assert collect_multiset(deduped_df.select("doc_id")) == Counter(
        {
            (class_id,)
            for _, class_id, *_ in brute_force_jaccard_join([*enumerate(crowded)])
        }
    )


def test_large_cluster_is_deduplicated_with_linear_work(spark, tmp_path):
    # Synthetic near-duplicates, plus one text that shares some of their buckets but matches none of them.
    base_text, count = make_prose(7, 100), 3_000
    texts = [
        *(f"{base_text} copy{i}" for i in range(count)),
        f"{base_text} {make_prose(8, 30)}",
    ]
    with recorded(spark, tmp_path) as metrics:
        deduped_df = drop_near_duplicates(
            documents(spark, texts), JoinSettings(block_texts=64)
        )
        assert collect_multiset(deduped_df.select("doc_id")) == Counter(
            [(0,), (count,)]
        )
    assert count <= sum(metrics.rows_per_task("FlatMapGroupsInArrow")) < 2 * count


def test_empty_input(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_report_on_sample_data(spark, sample_folder, sample_texts):
    assert collect_multiset(
        queries.near_duplicate_classes(spark, sample_folder)
    ) == brute_force_jaccard_join(list(sample_texts.items()))
