"""Queries that model relational customer, supplier and order tables as a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.functions.properties import sorted_properties
from graphdigest.operators.dependencies import MIN_SHARE
from graphdigest.plans.discovery import INCLUSIONS, import_tables
from graphdigest.plans.trade import market_summary, trade_graph
from graphdigest.runtime.staging import new_staging_path
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import EDGES, NODES, Tables

TRADE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return (
        Store.open(spark, new_staging_path(spark, "graph"))
        .commit(**{table_name: overwrite(df)})
        .read(table_name)
    )


def nodes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table rows as labelled graph nodes."""
    nodes = _write_and_read_back(
        NODES, trade_graph(Tables(spark, folder)).nodes()
    ).withColumn("props", sorted_properties())
    return nodes.selectExpr("labels[0] AS label", "source_key", "node_id", "props")


def edges_from_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store the foreign keys of the tables as typed edges, with unique, deterministic ids."""
    return _write_and_read_back(
        EDGES, trade_graph(Tables(spark, folder)).edges()
    ).selectExpr(
        "edge_type",
        "src_key",
        "dst_key",
        "int(props['linenumber']) AS linenumber",
        "edge_id",
        "src_id",
        "dst_id",
    )


def relational_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report which regions, nations and market segments are associated, and what connects them."""
    return market_summary(Tables(spark, folder))


def discover_table_graph(
    spark: SparkSession, folder: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Store the tables as a graph using inferred keys, and return the discovered inclusion dependencies."""
    tables = Tables(spark, folder).as_found(TRADE_TABLES)
    return import_tables(tables, new_staging_path(spark, "graph"), min_share).read(
        INCLUSIONS
    )
