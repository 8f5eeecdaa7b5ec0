"""Test the source targets, document repetitions and training positions of the curriculum mix."""

from collections import Counter

import pytest

from graphdigest.llm import queries
from graphdigest.llm.mixing import mix_sources, plan_mix
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_input_columns,
    split_words,
)
from tests.support import collect_multiset, frame, collect_tuples


def reference_capped_targets(sizes, weights, cap=3):
    targets, budget, uncapped = {}, sum(sizes.values()), dict(weights)
    while over_cap := [
        s
        for s in uncapped
        if budget * uncapped[s] / sum(uncapped.values()) > cap * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = cap * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets | {
        source: budget * weight / sum(uncapped.values())
        for source, weight in uncapped.items()
    }


def corpus(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return frame(
        spark,
        [(n, "word " * (1 + n % 7), "en", source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    docs = corpus(spark, {"B": 4, "a": 30, "b": 300, "é": 75, None: 100})
    rows = plan_mix(docs, queries.CURRICULUM).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.size * len(row.positions)
    expected = reference_capped_targets(
        sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    )
    assert [source for source in sizes if expected[source] == 3 * sizes[source]] != [
        "B"
    ]
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert all(abs(sampled_words[source] - expected[source]) <= 3.5 for source in sizes)
    assert {len(row.positions) for row in rows} == {0, 1, 2, 3}


def test_sorted_stream_follows_source_schedules(spark):
    docs = corpus(spark, {"rising": 400, "early": 400, "unlisted": 10})
    schedules = {"rising": [0, 2], "early": [4, 0, 0], "absent": [9]}
    stream = mix_sources(docs, schedules, share=0.8, with_position=True).collect()
    assert [row.position for row in stream] == sorted(row.position for row in stream)

    target = 0.4 * sum(len(split_words(row.text)) for row in docs.collect())
    schedule_cdfs = {
        "rising": lambda t: t * t,
        "early": lambda t: 1 - max(1 - 2 * t, 0) ** 2,
    }
    cumulative_words = Counter()
    for row in stream:
        size = len(split_words(row.text))
        assert cumulative_words[row.source] + size / 2 == pytest.approx(
            target * schedule_cdfs[row.source](row.position)
        )
        cumulative_words[row.source] += size
    assert cumulative_words == pytest.approx(
        {"rising": target, "early": target}, abs=3.5
    )


@pytest.mark.parametrize("share", [0.1, 0.45, 0.9, 1.5])
def test_short_documents_fill_remaining_budget(spark, share):
    sizes = [2000, 2100, *(1 + n % 7 for n in range(300))]
    rows = [("word " * size, "en", source) for source in "abcdef" for size in sizes]
    docs = frame(spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA)
    sampled_words = Counter()
    for row in plan_mix(docs, [[1]], share).collect():
        sampled_words[row.source] += row.size * len(row.positions)
    assert sampled_words == pytest.approx(
        dict.fromkeys("abcdef", share * sum(sizes)), abs=3.5
    )


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, odd_docs):
    plan_df = plan_mix(odd_docs, queries.CURRICULUM)
    columns = ("doc_id", "size", "source_size", "target", "positions")
    assert "text" not in plan_df.columns and preserves_input_columns(
        plan_df.selectExpr("*", "'' AS text"), *columns
    )
    actual = collect_multiset(plan_df.select(*columns))
    assert actual == collect_multiset(
        plan_mix(
            frame(spark, EDGE_CASE_ROWS[::-1], DOCUMENT_SCHEMA), queries.CURRICULUM
        ).select(*columns)
    )
    assert Counter(row[:2] for row in actual.elements()) == Counter(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert all(positions == () for _, size, *_, positions in actual if size == 0)


def test_empty_input_and_invalid_schedule(no_docs):
    mixed_df = mix_sources(no_docs, queries.CURRICULUM)
    assert (mixed_df.columns, mixed_df.count()) == (no_docs.columns, 0)
    with pytest.raises(ValueError):
        plan_mix(no_docs, {"web": [1, -1]})


def test_report_on_sample_data(spark, sample_folder, on_sample_sql):
    rows = collect_tuples(queries.curriculum_mix(spark, sample_folder))
    assert Counter(row[:3] for row in rows) == Counter(
        on_sample_sql(queries.DOCUMENT_AND_SOURCE_SIZES_SQL)
    )
    assert sum(row[4] for row in rows) == pytest.approx(
        sum(row[1] for row in rows), rel=0.02
    )

    source_by_doc = dict(on_sample_sql("SELECT doc_id, source FROM documents"))
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, size, _, _, num_words, _ in rows:
        sizes[source_by_doc[doc_id]] += size
        sampled_words[source_by_doc[doc_id]] += num_words
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    capped = set()
    for _ in weights:
        rate = (sizes.total() - 3 * sum(map(sizes.get, capped))) / sum(
            map(weights.get, weights.keys() - capped)
        )
        capped |= {
            source for source in weights if weights[source] * rate > 3 * sizes[source]
        }
    targets = {
        source: min(weight * rate, 3 * sizes[source])
        for source, weight in weights.items()
    }
    assert {source_by_doc[row[0]]: row[3] for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(row[1] for row in rows) / 2
        for source in targets
    )
    first_positions = [row[5][0] for row in rows if row[5]]
    assert first_positions == sorted(first_positions)
