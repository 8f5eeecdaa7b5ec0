"""Convert arbitrary relational tables without declared keys into a stored graph that can be summarised."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from graphdigest.functions.properties import NAMING_PROPERTIES
from graphdigest.operators.dependencies import (
    MIN_SHARE,
    KeyProfile,
    rename_columns_by_position,
    profile_keys,
)
from graphdigest.operators.relational import (
    EdgeSource,
    Endpoint,
    NodeSource,
    RelationalGraph,
    with_surrogate_key,
)
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import keep, create_local_dataframe
from graphdigest.runtime.threads import together
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import CATALOG, EDGES, NODES, SCHEMAS, reset_graph

COLUMNS = "table_columns"
INCLUSIONS = "table_inclusions"


def _comparable_expr(field: StructField) -> str:
    """Return SQL that converts a column to a groupable, orderable type, independent of the session time zone."""
    if isinstance(field.dataType, IntegralType):
        return f"bigint({field.name}) AS {field.name}"
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return f"to_json({field.name}) AS {field.name}"
    return (
        f"hex({field.name}) AS {field.name}"
        if isinstance(field.dataType, BinaryType)
        else field.name
    )


def _node_source(name: str, table: DataFrame, unique: Collection[str]) -> NodeSource:
    """Key rows by a unique column, preferably an integer one, or fall back to a content-based surrogate key."""
    df = rename_columns_by_position(table)
    df, properties = df.selectExpr(*map(_comparable_expr, df.schema)), dict(
        zip(table.columns, df.columns)
    )
    candidate_keys = [
        column
        for original_name, column in properties.items()
        if original_name in unique
    ]
    if not candidate_keys:
        return NodeSource(name, keep(with_surrogate_key(df)), "serial", properties)
    return NodeSource(
        name,
        df,
        min(candidate_keys, key=lambda key: df.schema[key].dataType != LongType()),
        properties,
    )


def _edge_source(foreign_key: Row, sources: Mapping[str, NodeSource]) -> EdgeSource:
    owner = sources[foreign_key.source_table]
    target = sources[foreign_key.target_table]
    edges = owner.rows.selectExpr(
        f"{owner.key} AS owner",
        f"{owner.properties[foreign_key.source_column]} AS target",
    )
    if (referenced_col := target.properties[foreign_key.target_column]) != target.key:
        key_lookup = target.rows.selectExpr(
            f"{referenced_col} AS target", f"{target.key} AS key"
        )
        edges = lookup_join(edges, key_lookup, "target").selectExpr(
            "owner", "key AS target"
        )
    edge_type = f"{foreign_key.source_table}.{foreign_key.source_column}->{foreign_key.target_table}.{foreign_key.target_column}"
    return EdgeSource(
        edge_type,
        edges,
        Endpoint(owner, "owner", is_owner=True),
        Endpoint(target, "target"),
    )


def discovered_graph(
    tables: Mapping[str, DataFrame], profile: KeyProfile
) -> RelationalGraph:
    """Define a graph with one node per row, labelled by its table, and one edge per foreign key reference."""
    unique_columns = profile.columns.where("is_unique").collect()
    jobs = [
        partial(
            _node_source,
            name,
            tables[name],
            {row.column_name for row in unique_columns if row.table_name == name},
        )
        for name in sorted(tables)
    ]
    sources = {
        source.label: source for source in together(profile.columns.sparkSession, *jobs)
    }
    foreign_keys = sorted(profile.inclusions.where("is_foreign_key").collect())
    return RelationalGraph(
        list(sources.values()), [_edge_source(key, sources) for key in foreign_keys]
    )


def _catalog(sources: Sequence[NodeSource]) -> DataFrame:
    """Build a catalog that names nodes by a string column like ``name`` or ``c_name``, else the key or first column."""

    def choose_name_column(source: NodeSource) -> str:
        columns = list(source.properties)
        string_cols = [
            column
            for column in columns
            if source.rows.schema[source.properties[column]].dataType == StringType()
        ]
        name_cols = (
            column
            for stem in NAMING_PROPERTIES
            for column in string_cols
            if column.split("_", 1)[-1] == stem
        )
        return [
            *name_cols,
            *(column for column in columns if source.properties[column] == source.key),
            *columns,
        ][0]

    rows = [
        (source.label, pos, list(source.properties), choose_name_column(source))
        for pos, source in enumerate(sources)
    ]
    schema = "label string, pos int, properties array<string>, default_property string"
    return create_local_dataframe(sources[0].rows.sparkSession, rows, schema)


def import_tables(
    tables: Mapping[str, DataFrame], output: str, min_share: float = MIN_SHARE
) -> Store:
    """Infer the keys of ``tables`` and overwrite the graph in ``output`` with the graph derived from them.

    The nodes, edges, catalog and profiling results (``table_columns``, ``table_inclusions``) are written in one commit.
    Ids depend only on table contents, not on table or row order.
    """
    profile = profile_keys(tables, min_share)
    spark = profile.columns.sparkSession
    graph = discovered_graph(tables, profile)
    edges = (
        graph.edges()
        if graph.edge_sources
        else create_local_dataframe(spark, [], SCHEMAS[EDGES])
    )
    results = {
        NODES: graph.nodes().drop("source_key"),
        EDGES: edges.drop("src_key", "dst_key"),
        CATALOG: _catalog(graph.node_sources),
        COLUMNS: profile.columns,
        INCLUSIONS: profile.inclusions,
    }
    return reset_graph(Store.open(spark, output)).commit(
        **{name: overwrite(df) for name, df in results.items()}
    )
