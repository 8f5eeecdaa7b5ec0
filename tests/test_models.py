"""Tests for label prediction and interest recommendation, including held-out baseline comparisons."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from graphdigest import StoredGraph
from graphdigest.operators.interests import get_active_interests
from graphdigest.operators.labeling import predict_labels
from graphdigest.operators.recommendations import hold_out_latest, recommend_interests
from graphdigest.runtime.staging import keep
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples

INTEREST_SCHEMA = "user_id long, label string, name string"


def test_label_prediction_errors_are_at_most_a_quarter_of_baseline(on_sample):
    held_out = [
        (actual, predicted)
        for _, actual, predicted in on_sample["predict_node_labels"]
        if actual
    ]
    baseline_errors = len(held_out) - max(
        Counter(actual for actual, _ in held_out).values()
    )
    assert len(held_out) >= 100
    assert (
        sum(actual != predicted for actual, predicted in held_out)
        <= baseline_errors / 4
    )


def test_every_held_out_or_unlabelled_node_gets_a_training_label(on_odd, odd_world):
    first_labels = {
        node: labels[0] if labels else None
        for node, labels, _ in odd_world["graph_nodes"]
    }
    training_labels = {
        node: label for node, label in first_labels.items() if label and node % 5
    }
    rows = on_odd["predict_node_labels"]
    assert Counter(row[:2] for row in rows) == Counter(
        first_labels.items() - training_labels.items()
    )
    assert {row[2] for row in rows} <= set(training_labels.values())


def test_held_out_labels_do_not_leak_into_training(spark):
    edges = frame(spark, [(1, 5, 10, "KNOWS", {})], "graph_edges")
    held_out = [(5, ["Hidden"], {}), (10, [], {})]
    without_training = predict_labels(frame(spark, held_out, "graph_nodes"), edges)
    with_training = predict_labels(
        frame(spark, [*held_out, (1, ["Seen"], {})], "graph_nodes"), edges
    )
    assert sorted(collect_tuples(without_training)) == [
        (5, "Hidden", None),
        (10, None, None),
    ]
    assert sorted(collect_tuples(with_training)) == [
        (5, "Hidden", "Seen"),
        (10, None, "Seen"),
    ]


def test_recommendations_recover_held_out_interests_missed_by_popularity_baseline(
    spark,
):
    rng, training_rows, held_out = Random(9), [], {}
    for user in range(600):
        *training_names, held_out[user] = (
            f"club {user % 12} topic {topic}" for topic in rng.sample(range(7), 3)
        )
        training_rows += [(user, "Topic", name) for name in training_names]
    interests = frame(spark, training_rows, INTEREST_SCHEMA)
    recommendations = collect_multiset(recommend_interests(interests))

    popular = {
        name for name, _ in Counter(name for *_, name in training_rows).most_common(7)
    }
    hits = sum(held_out[user] == name for user, _, _, name in recommendations)
    assert hits > 5 * sum(name in popular for name in held_out.values())
    assert (
        collect_multiset(recommend_interests(interests.repartition(3)))
        == recommendations
    )


def test_rarest_of_five_interests_can_determine_top_recommendation(spark):
    common_rows = [(user, "Tag", f"common {n}") for user in range(40) for n in range(4)]
    niche_rows = [
        (user, "Tag", f"{kind} {user % 2}")
        for user in range(100, 110)
        for kind in ("niche", "companion")
    ]
    rarest_rows = [(0, "Tag", "niche 0"), (1, "Tag", "niche 1")]
    actual = collect_tuples(
        recommend_interests(
            frame(spark, common_rows + niche_rows + rarest_rows, INTEREST_SCHEMA)
        )
    )
    assert {row[0]: row[3] for row in actual if row[0] < 2 and row[1] == 1} == {
        0: "companion 0",
        1: "companion 1",
    }


def reference_suggestions(rows):
    interests_by_user = defaultdict(set)
    user_counts = Counter(row[1:] for row in rows)
    for user, *interest in rows:
        interests_by_user[user].add(tuple(interest))
    pair_counts = Counter(
        pair
        for interests in interests_by_user.values()
        for pair in permutations(interests, 2)
    )
    for user, interests in sorted(interests_by_user.items()):
        scores = {
            item: max(
                pair_counts[seed, item] / (user_counts[seed] + 5) for seed in interests
            )
            for item in user_counts.keys() - interests
        }
        top_items = sorted(
            scores, key=lambda item: (-scores[item], -user_counts[item], item)
        )[:5]
        yield from (
            (user, rank, *interest) for rank, interest in enumerate(top_items, 1)
        )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = Random(3)
    sizes = [200, 160, 140, 40, 33, 20, 17, *[1, 2, 3, 6] * 30]
    return [
        (user, "Tag", f"tag {n}")
        for user, size in enumerate(sizes)
        for n in rng.sample(range(300), size)
    ]


def test_recommendations_match_all_pairs_reference(spark, uneven_rows):
    actual = recommend_interests(frame(spark, uneven_rows, INTEREST_SCHEMA))
    assert sorted(collect_tuples(actual)) == list(reference_suggestions(uneven_rows))


def test_recommendations_are_independent_of_wide_user_threshold(strained, uneven_rows):
    actual = recommend_interests(
        frame(strained, uneven_rows, INTEREST_SCHEMA), wide_above=2
    )
    assert sorted(collect_tuples(actual)) == list(reference_suggestions(uneven_rows))


def test_users_with_many_interests_do_not_cause_join_explosion(spark, tmp_path):
    skewed_rows = [
        (-user, "Tag", f"tag {1_000 * user + n}")
        for user in (1, 2)
        for n in range(4_000)
    ]
    rows = skewed_rows + [
        (user, "Tag", f"tag {2 * user + n}") for user in range(2_000) for n in range(3)
    ]
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(
                collect_tuples(recommend_interests(frame(spark, rows, INTEREST_SCHEMA)))
            )
            == 5 * 2_002
        )
    assert len(rows) < sum(metrics.rows_per_task("Join")) < 100 * len(rows)


def test_recommendations_beat_popularity_baseline_on_sample_data(spark, data_dir):
    graph = StoredGraph(spark, data_dir / "sf0.1")
    active_df = keep(get_active_interests(graph.tables.events, graph.name_index))
    training_df = hold_out_latest(active_df).select("user_id", "label", "name")
    training_rows = set(collect_tuples(training_df))
    held_out = (
        set(collect_tuples(active_df.select(*training_df.columns))) - training_rows
    )

    user_counts = Counter(row[1:] for row in training_rows)
    popular = sorted(
        user_counts, key=lambda interest: (-user_counts[interest], interest)
    )[:100]
    baseline_hits = sum(
        (label, name) in [i for i in popular if (user, *i) not in training_rows][:5]
        for user, label, name in held_out
    )
    hits = len(
        held_out & set(collect_tuples(recommend_interests(training_df).drop("rank")))
    )
    assert len(held_out) >= 500 and hits > 1.5 * baseline_hits


def test_recommends_remaining_interests_when_user_has_nearly_all(spark):
    rows = [(1, "Tag", f"tag {n}") for n in range(200)] + [
        (2, "Tag", "tag 0"),
        (2, "Tag", "rare"),
        (3, "Film", "rare"),
    ]
    actual = collect_tuples(recommend_interests(frame(spark, rows, INTEREST_SCHEMA)))
    assert {row[2:] for row in actual if row[0] == 1} == {
        ("Tag", "rare"),
        ("Film", "rare"),
    }
    assert Counter(row[0] for row in actual) == {1: 2, 2: 5, 3: 5}


def test_recommendations_come_from_training_interests_of_other_users(on_odd):
    name_by_event = {
        event: name for event, _, _, name, _ in on_odd.stated("interest_lookup")
    }
    interests_by_user = defaultdict(dict)
    spans = sorted(on_odd.stated("interest_spans"), key=lambda span: (span[2], span[0]))
    for event, user, timestamp, label, _, _, cleared_at in spans:
        if cleared_at is None:
            interests_by_user[user][label, name_by_event[event]] = timestamp, event
    for user, interests in interests_by_user.items():
        if user % 5 == 0 and len(interests) > 1:
            del interests[max(interests, key=interests.get)]

    rows = on_odd["recommend_interests"]
    candidates = {
        interest for interests in interests_by_user.values() for interest in interests
    }
    assert sorted(row[:2] for row in rows) == [
        (user, rank) for user in sorted(interests_by_user) for rank in range(1, 6)
    ]
    assert len({(user, label, name) for user, _, label, name in rows}) == len(rows)
    assert all(
        (label, name) in candidates - interests_by_user[user].keys()
        for user, _, label, name in rows
    )
