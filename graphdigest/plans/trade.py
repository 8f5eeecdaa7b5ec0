"""Build graphs from TPC-H-style tables of regions, nations, customers, suppliers, parts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.naming import Naming
from graphdigest.operators.mining import mine_graph
from graphdigest.operators.paths import connecting_paths
from graphdigest.operators.relational import (
    EdgeSource,
    Endpoint,
    NodeSource,
    RelationalGraph,
)
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import keep, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import MiningSettings
from graphdigest.sources.tables import Tables

_NAMING_PROPERTIES = {
    "Region": "name",
    "Nation": "name",
    "Customer": "name",
    "Supplier": "name",
    "Segment": "code",
}


def market_graph(tables: Tables) -> RelationalGraph:
    """Build a graph of customers, suppliers, their locations and customer market segments.

    Customers and suppliers are linked directly to both their nation and their region, so that both appear in
    their baskets for rule mining.
    """
    region = NodeSource("Region", tables["region"], "r_regionkey", {"name": "r_name"})
    nation = NodeSource("Nation", tables["nation"], "n_nationkey", {"name": "n_name"})
    customer = NodeSource(
        "Customer",
        tables["customer"],
        "c_custkey",
        {"name": "c_name", "mktsegment": "c_mktsegment"},
    )
    supplier = NodeSource(
        "Supplier", tables["supplier"], "s_suppkey", {"name": "s_name"}
    )
    segments = customer.rows.selectExpr("c_mktsegment").dropna().distinct()
    segment = NodeSource("Segment", segments, "c_mktsegment", {"code": "c_mktsegment"})

    def build_foreign_key_edges(
        edge_type: str, owner: NodeSource, foreign_key: str, target: NodeSource
    ) -> EdgeSource:
        return EdgeSource(
            edge_type,
            owner.rows,
            Endpoint(owner, owner.key, is_owner=True),
            Endpoint(target, foreign_key),
        )

    def build_region_edges(
        edge_type: str, owner: NodeSource, nation_key: str
    ) -> EdgeSource:
        rows = lookup_join(
            owner.rows,
            nation.rows.selectExpr(f"n_nationkey AS {nation_key}", "n_regionkey"),
            nation_key,
        )
        return EdgeSource(
            edge_type,
            rows,
            Endpoint(owner, owner.key, is_owner=True),
            Endpoint(region, "n_regionkey"),
        )

    return RelationalGraph(
        [region, nation, customer, supplier, segment],
        [
            build_foreign_key_edges("IN_REGION", nation, "n_regionkey", region),
            build_foreign_key_edges("LIVES_IN", customer, "c_nationkey", nation),
            build_foreign_key_edges("BASED_IN", supplier, "s_nationkey", nation),
            build_region_edges("BUYS_IN", customer, "c_nationkey"),
            build_region_edges("SELLS_IN", supplier, "s_nationkey"),
            build_foreign_key_edges("IN_SEGMENT", customer, "c_mktsegment", segment),
        ],
    )


def trade_graph(tables: Tables) -> RelationalGraph:
    """Extend the market graph with customer orders and the parts they contain."""
    market = market_graph(tables)
    customer = next(
        source for source in market.node_sources if source.label == "Customer"
    )
    part = NodeSource(
        "Part", tables["part"], "p_partkey", {"name": "p_name", "brand": "p_brand"}
    )
    order = NodeSource(
        "Order",
        tables["orders"],
        "o_orderkey",
        {"priority": "o_orderpriority", "status": "o_orderstatus"},
    )
    placed = EdgeSource(
        "PLACED",
        order.rows,
        Endpoint(customer, "o_custkey"),
        Endpoint(order, order.key, is_owner=True),
    )
    contains = EdgeSource(
        "CONTAINS",
        tables["lineitem"],
        Endpoint(order, "l_orderkey"),
        Endpoint(part, "l_partkey"),
        {"linenumber": "l_linenumber"},
    )
    return RelationalGraph(
        [*market.node_sources, part, order], [*market.edge_sources, placed, contains]
    )


def market_summary(
    tables: Tables, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return the general summary of the market graph, with ``node_keys`` identifying the source rows."""
    graph = market_graph(tables)
    node_key = F.expr("concat(labels[0], ':', source_key) AS key")
    caption = F.struct(node_key, Naming(_NAMING_PROPERTIES).caption().alias("text"))
    edges, captions = together(
        tables.spark,
        lambda: keep(
            graph.edges().selectExpr("edge_id", "src_id", "dst_id", "edge_type")
        ),
        lambda: stage(graph.nodes().select("node_id", caption.alias("caption"))),
    )
    paths = connecting_paths(
        edges, mine_graph(captions.frame, edges, settings).rule_nodes, captions
    )
    return paths.selectExpr(
        "path_nodes.key AS node_keys", "path_nodes.text AS path_nodes", "relationships"
    )
