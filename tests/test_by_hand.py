"""Hand-computed test cases for operators that are otherwise checked only against reference SQL."""

from graphdigest import FixedSupport
from graphdigest.operators.dumps import diff_rules
from graphdigest.operators.itemsets import closed_itemsets
from graphdigest.operators.rules import (
    fixed_support_itemsets,
    fixed_support_rules,
    minimal_rules,
    validate_on_holdout,
)
from graphdigest.operators.shapes import path_patterns
from graphdigest.plans.snapshots import latest_changes
from graphdigest.runtime.staging import stage
from graphdigest.sources.dump_files import DumpTable
from tests.support import frame, collect_tuples
from tests.worlds import make_dump_rows, edge_line, node_line

# Item 1 appears in four baskets, item 2 in three, and item 3 in two. Baskets 5, 10 and 15 form the holdout set.
BASKETS = [(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [1, 2]), (4, [1, 9])]
HELD_OUT = [(5, [1, 2]), (10, [2, 7]), (15, [1, 2, 8])]


def baskets(spark, rows=BASKETS):
    return stage(frame(spark, rows, "node_id long, items array<long>"))


def test_closed_itemsets(spark):
    result_df = closed_itemsets(
        fixed_support_itemsets(baskets(spark), FixedSupport(min_baskets=2))
    )
    assert sorted(collect_tuples(result_df)) == [
        ((1,), 4, False),
        ((1, 2), 3, False),
        ((1, 2, 3), 2, True),
    ]


def test_minimal_rules_keeps_longer_rule_only_with_higher_confidence(spark):
    rules = fixed_support_rules(
        baskets(spark, [*BASKETS, (6, [2, 8])]), FixedSupport(min_baskets=2)
    )
    multi_item_rules = {
        row
        for row in collect_tuples(
            minimal_rules(stage(rules)).select("antecedent", "consequent")
        )
        if len(row[0]) > 1
    }
    assert multi_item_rules == {((1, 2), 3)}


def test_validates_rules_on_holdout_baskets(spark):
    result_df = validate_on_holdout(
        baskets(spark, BASKETS + HELD_OUT), FixedSupport(min_baskets=3)
    )
    assert sorted(collect_tuples(result_df)) == [
        ((1,), 2, 3 / 4, 2, 2, 1.0),
        ((2,), 1, 1.0, 3, 2, 2 / 3),
    ]


def test_rule_drift(spark):
    schema = "antecedent array<long>, consequent long, confidence double, lift double"
    old_rules = frame(spark, [([1], 2, 0.5, 2.0), ([2], 1, 0.6, 3.0)], schema)
    new_rules = frame(spark, [([1], 2, 0.9, 1.0), ([1, 3], 2, 1.0, 4.0)], schema)
    assert sorted(collect_tuples(diff_rules(old_rules, new_rules))) == [
        ((1,), 2, "kept", 0.5, 2.0, 0.9, 1.0),
        ((1, 3), 2, "appeared", None, None, 1.0, 4.0),
        ((2,), 1, "vanished", 0.6, 3.0, None, None),
    ]


def test_snapshot_changes_ignore_key_order_and_null_values(spark):
    old_lines = [
        node_line(1, props={"a": "x", "b": "y"}),
        node_line(2),
        node_line(3),
        edge_line(1, 1, 2),
        edge_line(2, 1, 3),
    ]
    new_lines = [
        node_line(1, props={"b": "y", "c": None, "a": "x"}),
        node_line(2, ["City"]),
        node_line(4),
        *old_lines[3:],
    ]
    files = {
        ("d", "v0.dump"): [node_line(77)],
        ("d", "v1.dump"): old_lines,
        ("d", "v2.dump"): new_lines,
    }
    changes = latest_changes(
        DumpTable(frame(spark, make_dump_rows(files), "dump_lines"))
    )
    assert sorted(row[1:] for row in collect_tuples(changes)) == [
        ("edge", 2, "removed"),
        ("node", 2, "changed"),
        ("node", 3, "removed"),
        ("node", 4, "added"),
    ]


def test_path_patterns_between_two_actors_and_their_city(spark, cinema):
    anchors = stage(frame(spark, [(1,), (2,), (8,)], "node_id long"))
    assert sorted(
        collect_tuples(path_patterns(cinema.nodes, cinema.edges, anchors))
    ) == [
        (("City", "Person"), ("LIVES_IN",), 1, 1),
        (("Person", "City"), ("LIVES_IN",), 1, 1),
        (("Person", "Film", "Person"), ("ACTED_IN", "ACTED_IN"), 4, 2),
    ]
