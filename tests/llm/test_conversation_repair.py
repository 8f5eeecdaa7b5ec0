"""Tests that repairs have minimum cost with lexicographic tie-breaking, chunked or not. All turns are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphdigest.llm import conversation_repair as repair
from graphdigest.llm import edit_trails
from graphdigest.llm.edit_trails import Trail
from graphdigest.runtime.staging import keep
from tests.llm.repairs import find_min_cost_repair, reference_report
from tests.llm.texts import thorough_settings, add_conflicting_columns
from tests.support import frame, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "agent", "tool", "User", "", None]
)


def make_random_turns(seed, conv_id, num_turns):
    rng = Random(seed)

    def make_text():
        message = f"Line {rng.randrange(num_turns)}"
        return rng.choice(
            [
                f"{message}.",
                f"{message}?\v\f",
                f"{message}!",
                message,
                f"{message}.\xa0",
                " \n",
                "",
                None,
            ]
        )

    turn_numbers = [
        rng.choice([None, *[rng.randrange(-2, 2 * num_turns)] * 9])
        for _ in range(num_turns)
    ]
    return [
        (conv_id, turn_number, rng.choice(ROLES), make_text())
        for turn_number in turn_numbers
    ]


def assert_matches_reference(repaired_df, rows):
    digests = dict(collect_tuples(repair.transcript_digests(repaired_df)))
    actual = {
        conv_id: (*report, digests[conv_id])
        for conv_id, *report in collect_tuples(repair.build_repair_reports(repaired_df))
    }
    assert actual == {
        key: reference_report([row[1:] for row in rows if row[0] == key])
        for key in {row[0] for row in rows}
    }


@pytest.mark.parametrize(
    "modulus", [edit_trails.HASH_MODULUS, 3, 1], ids=["sound", "colliding", "useless"]
)
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_trails, "HASH_MODULUS", modulus)
    rng, trails = Random(1), [(Trail(), "")]
    for _ in range(150):
        (trail, audit), edit_codes = rng.choice(trails), "".join(
            rng.choices("DK", k=rng.choice([1, 2, 40]))
        )
        trails.append((trail.extended(edit_codes), audit + edit_codes))
    assert all(str(trail) == audit for trail, audit in trails)
    assert all(
        (left < right) == (left_str < right_str)
        for left, left_str in trails
        for right, right_str in trails
    )


@thorough_settings
@given(shape=st.text("suaoSUAO-", max_size=12))
def test_repair_plan_matches_reference_search(shape):
    violations = [
        "blank" if code == "-" else "truncated" if code.isupper() else None
        for code in shape
    ]
    expected = find_min_cost_repair(
        [(0, code.lower(), "text") for code in shape], violations
    )
    assert (
        repair._plan_repair(
            repair.EditCosts(), f"{shape}$", repair.START, repair.FINISHED
        )[:2]
        == expected[:2]
    )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brie"),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", " ", "So?")),
    ]
    repaired_df = repair.repair_conversations(
        frame(
            spark, [(7, 2 * n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
        )
    )
    assert collect_tuples(repair.build_repair_reports(repaired_df)) == [
        (7, 5, 1, 1, 1, 4, 11, "KKDIKDR")
    ]
    assert collect_tuples(repaired_df.selectExpr("inline(turns)")) == [
        (0, "system", "Be brie"),
        (2, "user", "Hi!"),
        (None, "assistant", ""),
        (6, "user", "Hello."),
        (10, "assistant", "So?"),
    ]


def test_custom_edit_costs_change_repair(spark):
    turns = frame(spark, [(1, 0, "assistant", "Unasked.")], TURN_SCHEMA)
    for costs, expected_audit in (
        (repair.EditCosts(), "IK"),
        (repair.EditCosts(delete=1), "D"),
    ):
        assert repair.repair_conversations(turns, costs).first().audit == expected_audit


def test_inserts_turn_when_input_columns_are_non_nullable(spark):
    turns = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'Anyone?' AS text"
    )
    assert repair.repair_conversations(turns).first().turns == [
        (0, "user", "Anyone?"),
        (None, "assistant", ""),
    ]


def test_edge_case_rows_match_reference(strained):
    rows = [
        row for n in range(150) for row in make_random_turns(n, n or None, 1 + n % 9)
    ]
    rows += rows[:30] + [
        (200, 0, "user", "long " * 400_000),
        (201, None, None, None),
        (202, 2**62, "user", "Late."),
    ]
    turns = add_conflicting_columns(frame(strained, rows, TURN_SCHEMA)).selectExpr(
        "*", "1 AS shape", "2 AS rows"
    )
    assert_matches_reference(keep(repair.repair_conversations(turns)), rows)


def test_chunked_repair_of_long_conversations_matches_reference(strained):
    rows = (
        make_random_turns(1, 1, 700)
        + make_random_turns(2, None, 40)
        + make_random_turns(3, 3, 5)
        + [(4, 0, "user", "Again.")] * 100
    )
    rows += [(5, n, "user", f"Monologue {n}.") for n in range(301)] + [
        (6, None, "user", "")
    ] * 50
    repaired_df = keep(
        repair.repair_conversations(frame(strained, rows, TURN_SCHEMA), part_rows=16)
    )
    assert (
        max(len(chunk.audit.replace("I", "")) for chunk in repaired_df.collect()) == 16
    )
    assert_matches_reference(repaired_df, rows)


def test_empty_input(spark):
    repaired_df = repair.repair_conversations(frame(spark, [], TURN_SCHEMA))
    assert (
        repair.build_repair_reports(repaired_df).collect()
        == repair.transcript_digests(repaired_df).collect()
        == []
    )
