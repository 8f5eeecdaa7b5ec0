"""Key and foreign key discovery matches a brute-force column comparison and builds a graph with deterministic IDs."""

from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graphdigest import StoredGraph
from graphdigest.plans.discovery import COLUMNS, INCLUSIONS, import_tables
from graphdigest.queries.relational import TRADE_TABLES
from tests.support import collect_multiset, frame, collect_tuples


def brute_force_column_matches(folder):
    columns = {}
    for name in TRADE_TABLES:
        table = pq.read_table(folder / f"{name}.parquet")
        for field in table.schema:
            if pa.types.is_integer(field.type) or pa.types.is_string(field.type):
                columns[name, field.name] = Counter(table[field.name].to_pylist())
    matches = []
    for (source, values), (target, keys) in permutations(columns.items(), 2):
        distinct = values.keys() - {None}
        if (
            None not in keys
            and len(keys) == keys.total()
            and (shared := distinct & keys.keys())
        ):
            is_foreign_key = source[1].split("_", 1)[-1] == target[1].split("_", 1)[-1]
            counts = (
                len(distinct),
                len(shared),
                len(keys),
                sum(values[value] for value in shared),
            )
            matches += [(*source, *target, *counts, is_foreign_key)] * (
                10 * len(shared) >= 9 * len(distinct)
            )
    return Counter(matches)


@pytest.mark.parametrize("tables", ["on_sample", "on_odd"])
def test_inclusion_dependencies_match_brute_force(request, tables):
    runner = request.getfixturevalue(tables)
    assert (
        Counter(runner["discover_table_graph"])
        == brute_force_column_matches(runner.folder)
        != Counter()
    )


def test_discovers_foreign_keys_in_sample_data(on_sample):
    foreign_keys = {
        (row[1], row[3]) for row in on_sample["discover_table_graph"] if row[-1]
    }
    assert foreign_keys >= {
        ("n_regionkey", "r_regionkey"),
        ("c_nationkey", "n_nationkey"),
        ("s_nationkey", "n_nationkey"),
        ("o_custkey", "c_custkey"),
        ("l_orderkey", "o_orderkey"),
        ("l_partkey", "p_partkey"),
        ("l_suppkey", "s_suppkey"),
    }


def make_sample_tables(spark, order=1):
    towns = [(n, f"T{n}", f"Town {n}") for n in range(9)] + [
        (2**63 - 1, "t0", "Town 0")
    ]
    visits = [(f"T{n % 10}", 0.5, {"by": "bus"}, b"\0") for n in range(20)] + [
        (None, None, None, None)
    ]
    people = [(f"P{n}", n % 3 or None) for n in range(6)]
    return {
        "town's": frame(
            spark, towns[::order], "t_id long, t_code string, t_name string"
        ),
        "visit": frame(
            spark,
            visits[::order],
            "`v.x_code` string, serial double, how map<string, string>, c0 binary",
        ),
        "person": frame(spark, people[::order], "tag string, home_id smallint"),
        "nothing": frame(spark, [], "n_id long"),
    }


def test_import_tables_builds_same_graph_regardless_of_input_order(
    spark, strained, tmp_path
):
    store = import_tables(make_sample_tables(spark), tmp_path / "one")
    unique_columns = {
        column
        for (column,) in collect_tuples(
            store.read(COLUMNS).where("is_unique").select("column_name")
        )
    }
    assert unique_columns == {"t_id", "t_code", "tag", "n_id"}

    graph = StoredGraph(spark, tmp_path / "one")
    captions = dict(collect_tuples(graph.captions.frame))
    edges = collect_tuples(graph.edges)
    assert len(captions) == 10 + 21 + 6 and len({edge[0] for edge in edges}) == len(
        edges
    )
    assert len(edges) == sum(
        row.linked_rows
        for row in store.read(INCLUSIONS).where("is_foreign_key").collect()
    )
    assert Counter(
        (captions[src], captions[dst]) for _, src, dst, *_ in edges
    ) == Counter(
        [(f"visit:T{n}", f"town's:Town {n}") for n in range(9)] * 2
        + [(f"person:P{n}", f"town's:Town {n % 3}") for n in (1, 2, 4, 5)]
    )
    assert not graph.paths.isEmpty()

    reordered_store = import_tables(
        dict(reversed(make_sample_tables(strained, -1).items())), tmp_path / "two"
    )
    assert all(
        collect_multiset(reordered_store.read(name))
        == collect_multiset(store.read(name))
        for name in ("graph_nodes", "graph_edges")
    )


def test_tables_without_foreign_keys_produce_no_edges(spark, tmp_path):
    store = import_tables(
        {"reading": frame(spark, [(0.5,), (0.5,)], "value double")}, tmp_path
    )
    assert [
        store.read(name).count() for name in ("graph_nodes", "graph_edges", COLUMNS)
    ] == [2, 0, 0]
