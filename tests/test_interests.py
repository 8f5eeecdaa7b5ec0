"""Tests for point-in-time interests, stored interest profiles and spelling suggestions."""

from collections import Counter
from datetime import timedelta
from random import Random

from graphdigest import Store
from graphdigest.operators.nodes import name_index
from graphdigest.operators.requests import distinct_requests
from graphdigest.operators.spelling import suggest_spellings
from graphdigest.plans.personalized import seed_requests
from graphdigest.plans.registration import REJECTS, register_interests, stored_interests
from graphdigest.runtime.staging import stage
from tests import brute_force
from tests.support import collect_multiset, frame, collect_tuples
from tests.worlds import START


def at(minutes):
    return START + timedelta(minutes=minutes)


# A synthetic user session. The clear event has the same timestamp as the add events just before and after it.
EVENTS = [
    (1, 7, at(0), "add", "Person", "ada"),
    (2, 7, at(5), "add", "Person", "cy"),
    (3, 7, at(5), "clear", None, None),
    (4, 7, at(5), "add", "Person", "O'BO"),
    (5, 7, at(90), "add", "Film", "dawn: part 1"),
    (6, 7, at(90), "add", "Film", "Dusk "),
]


def test_request_uses_events_at_or_before_its_timestamp(spark, cinema):
    requests = frame(
        spark,
        [(minutes, 7, at(minutes), None, None) for minutes in (-1, 0, 5, 60, 90)],
        "summary_requests",
    )
    seeded_requests = seed_requests(
        cinema, frame(spark, EVENTS * 2, "interest_events"), distinct_requests(requests)
    )
    seeds = sorted(
        collect_tuples(seeded_requests.seeds.frame.select("request_id", "node_id"))
    )
    assert seeds == [(0, 1), (0, 4), (5, 2), (60, 2), (90, 2), (90, 6)]


def test_registration_applies_late_arriving_clear_and_is_idempotent(
    spark, cinema, tmp_path
):
    def register(events):
        store = register_interests(
            cinema, frame(spark, events, "interest_events"), Store.open(spark, tmp_path)
        )
        names = sorted(row[2] for row in collect_tuples(stored_interests(store)))
        return names, collect_tuples(store.read(REJECTS).select("typed_name"))

    assert register(EVENTS[:2] + EVENTS[3:]) == (
        ["ADA", "Cy", "Dawn: Part 1", "O'Bo"],
        [("Dusk ",)],
    )
    assert (
        register(EVENTS[2:3])
        == register(EVENTS)
        == (["Dawn: Part 1", "O'Bo"], [("Dusk ",)])
    )


def test_spelling_suggestions_match_brute_force_for_any_name_length(spark):
    rng, alphabet = Random(11), "abé🎬 \n"
    names = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 7, 63, 64, 65, 129, 700)
    ]
    typed_names = []
    for name in names * 12:
        for _ in range(rng.choice([1, 1, 2])):
            edit_pos = rng.choice([0, len(name), rng.randint(0, len(name))])
            name = (
                name[:edit_pos]
                + rng.choice(["", *alphabet])
                + name[edit_pos + rng.randint(0, 1) :]
            )
        typed_names.append(name)
    names_df = frame(
        spark,
        [("Tag", name, name.upper()) for name in names],
        "label string, name_key string, name string",
    )
    events = frame(
        spark,
        [(n, 1, START, "add", "Tag", text) for n, text in enumerate(typed_names)],
        "interest_events",
    )

    candidates = {
        n: [name.upper() for name in names if brute_force.is_one_edit_apart(name, text)]
        for n, text in enumerate(typed_names)
    }
    expected = Counter(
        (n, min(matches), len(matches))
        for n, matches in candidates.items()
        if matches and typed_names[n] not in names
    )
    assert (
        collect_multiset(suggest_spellings(events, stage(name_index(names_df))))
        == expected
    )
