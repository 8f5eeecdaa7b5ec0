"""Index a graph once, so that a name lookup or user request reads only the relevant neighbourhood."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.graph import Graph
from graphdigest.operators.adjacency import adjacency, hops_from
from graphdigest.operators.interests import (
    NAME_KEY,
    filter_add_events,
    look_up_interests,
    create_interests_df,
)
from graphdigest.operators.paths import PATH_COLUMNS, loose_paths, strict_paths
from graphdigest.runtime.joins import semi_join
from graphdigest.runtime.staging import StagedFrame, keep, create_local_dataframe, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import DEFAULT_MODE, Mode
from graphdigest.sources.graph_index import (
    HOPS,
    INDEX_NOTE,
    NAMED_NODES,
    GraphIndex,
    write_hops,
    write_named_nodes,
    write_names,
)
from graphdigest.sources.store import Store


def _write_hops(graph: Graph, store: Store) -> Store:
    """Store each hop with both endpoint captions to avoid a per-neighbour lookup at query time."""
    hops = adjacency(graph.edges).drop("is_forward")
    degrees = hops.groupBy("node_id").agg(F.expr("count(*) AS degree"))
    return write_hops(
        store, hops, stage(degrees.join(graph.captions.frame, "node_id", "left"))
    )


def _answers(named_nodes: DataFrame, hops: DataFrame) -> DataFrame:
    """Count nodes and paths per name. A hop starts one loose path per edge at its target, including its own edge."""
    path_counts = hops.groupBy("node_id").agg(
        F.expr("count(*) AS strict"), F.expr("sum(neighbor_degree) AS loose")
    )
    # Spark uses a sort aggregate for min() on strings, which is fast only if the first key has high cardinality.
    return (
        named_nodes.join(path_counts, "node_id", "left")
        .groupBy("name_key", "label")
        .agg(
            F.expr("count(*) AS node_count"),
            F.expr("min(name) AS actual_name"),
            F.expr("coalesce(sum(strict), 0) AS strict_paths"),
            F.expr("coalesce(sum(loose), 0) AS loose_paths"),
        )
        .select(*NAME_KEY, "node_count", "actual_name", "strict_paths", "loose_paths")
    )


def build_index(graph: Graph, output: str) -> GraphIndex:
    """Index the whole graph for lookups. Any existing index is replaced in one commit; other tables are preserved."""
    store = Store.open(graph.spark, output).noting(**{INDEX_NOTE: graph.origin()})

    def store_named_nodes() -> tuple[StagedFrame, Store]:
        named_nodes = stage(graph.names)
        return named_nodes, write_named_nodes(
            store, named_nodes.frame.drop("name"), named_nodes.rows
        )

    (named_nodes, nodes_store), hops_store = together(
        graph.spark, store_named_nodes, lambda: _write_hops(graph, store)
    )
    merged = hops_store.having({NAMED_NODES: nodes_store.tables[NAMED_NODES]})
    merged = merged.noting(
        **{INDEX_NOTE: hops_store.notes[INDEX_NOTE] | nodes_store.notes[INDEX_NOTE]}
    )
    return GraphIndex(
        write_names(
            merged, _answers(named_nodes.frame, merged.read(HOPS)), named_nodes.rows
        ).commit()
    )


def look_up_events(index: GraphIndex, events: DataFrame) -> DataFrame:
    """Resolve a small batch of ``add`` events with ``interests.look_up_interests``, reading only the names they use."""
    return look_up_interests(events, index.names(filter_add_events(events)))


def look_up_name(
    index: GraphIndex, label: str | None, typed_name: str | None
) -> DataFrame:
    """Return one row with the validity, stored form, and node and path counts of a user-entered name."""
    schema = "action string, label string, typed_name string"
    result = look_up_events(
        index,
        create_local_dataframe(
            index.store.folder.spark, [("add", label, typed_name)], schema
        ),
    )
    count_exprs = (
        f"coalesce({column}, 0) AS {column}"
        for column in ("strict_paths", "loose_paths")
    )
    return result.selectExpr("node_count", "actual_name", "is_valid", *count_exprs)


def indexed_loose_paths(
    index: GraphIndex, first_hops: DataFrame, seeds: StagedFrame
) -> DataFrame:
    """Return all paths from each request's seeds. ``first_hops`` must include every indexed hop from those seeds."""
    seed_hops = keep(hops_from(first_hops, seeds))
    second_hops = index.hops_from(
        seed_hops.selectExpr("neighbor_id AS node_id"), exact=False
    )
    return loose_paths(second_hops, seeds, first_hops=seed_hops)


def indexed_summary(
    index: GraphIndex, interests: Mapping[str, Sequence[str]], mode: Mode = DEFAULT_MODE
) -> DataFrame:
    """Return the captioned paths of one strict or loose request, given as names by label, using only the index."""
    if Mode(mode) == Mode.ASSOCIATION:
        raise ValueError(
            "An association summary needs the rules of the graph, which an index does not hold."
        )
    interests_df = create_interests_df(index.store.folder.spark, interests)
    nodes = (
        semi_join(index.named_nodes(interests_df), interests_df, NAME_KEY)
        .select("node_id")
        .distinct()
    )
    seeds = stage(nodes.selectExpr("0L AS request_id", "0L AS user_id", "node_id"))
    hops = index.hops_from(seeds.frame)
    paths = (
        strict_paths(hops, seeds)
        if mode == Mode.STRICT
        else indexed_loose_paths(index, hops, seeds)
    )
    return paths.selectExpr(*PATH_COLUMNS)
