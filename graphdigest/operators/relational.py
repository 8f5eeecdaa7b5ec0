"""Map relational tables to a property graph with unique, deterministic ids.

An id is a per-source serial number followed by a few bits that identify the source. An integer key small enough
to leave room for those bits maps directly to an even serial. Other rows get odd serials based on their content,
never on a hash alone, so ids cannot collide and an out-of-range key never changes the id of an in-range key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.runtime.threads import ThreadSafeCachedProperty, together

# Number of id bits that identify the source, unless more are needed or requested.
SOURCE_BITS = 4

# Rows are numbered within BUCKETS hash buckets; duplicates are split into runs of at most RUN_LENGTH rows.
BUCKETS = 65_536
RUN_LENGTH = 10_000


@dataclass(frozen=True, eq=False)
class NodeSource:
    """A table that yields one node per row. ``key`` is a unique column, and ``properties`` maps names to columns."""

    label: str
    rows: DataFrame
    key: str
    properties: Mapping[str, str]


@dataclass(frozen=True)
class Endpoint:
    """The foreign key column that references the node at one end of an edge.

    Set ``is_owner`` if each row references a distinct, existing node. The edge then reuses that node's serial.
    """

    node: NodeSource
    column: str
    is_owner: bool = False


@dataclass(frozen=True, eq=False)
class EdgeSource:
    """A table that yields one edge per row whose two foreign keys both match a node."""

    edge_type: str
    rows: DataFrame
    source: Endpoint
    target: Endpoint
    properties: Mapping[str, str] = field(default_factory=dict)


def with_surrogate_key(rows: DataFrame) -> DataFrame:
    """Add a unique ``serial`` that depends only on the content of the rows. Duplicate rows are allowed.

    Duplicates are counted first and distributed across buckets in runs, so a frequent value cannot skew one task.
    """
    columns = rows.columns
    columns_sql = ", ".join(columns)
    runs = rows.groupBy(*columns).agg(F.expr("count(*) AS copies"))
    runs = runs.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {RUN_LENGTH}L)) AS skipped"
    ).selectExpr(
        "*",
        f"least(copies - skipped, {RUN_LENGTH}) AS run",
        f"pmod(xxhash64({columns_sql}, skipped), {BUCKETS}) AS bucket",
    )
    window_sql = (
        f"PARTITION BY bucket ORDER BY {columns_sql}, skipped ROWS UNBOUNDED PRECEDING"
    )
    numbered = runs.selectExpr("*", f"sum(run) OVER ({window_sql}) AS last").selectExpr(
        "*", "explode(sequence(last - run, last - 1)) AS place"
    )
    return numbered.selectExpr(*columns, f"place * {BUCKETS} + bucket AS serial")


def _property_map(properties: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` from the given columns, omitting null values."""
    if not properties:
        return F.expr("CAST(map() AS map<string, string>)")
    values = F.expr(
        f"array({', '.join(f'string({column})' for column in properties.values())})"
    )
    return F.map_filter(
        F.map_from_arrays(F.lit(list(properties)), values),
        lambda _, value: F.isnotnull(value),
    )


class RelationalGraph:
    """A property graph defined by node sources and edge sources."""

    def __init__(
        self,
        node_sources: Sequence[NodeSource],
        edge_sources: Sequence[EdgeSource],
        source_bits: int = SOURCE_BITS,
    ) -> None:
        """Ids remain stable when sources are appended, as long as every source index fits in ``source_bits``."""
        self.node_sources = list(node_sources)
        self.edge_sources = list(edge_sources)
        self._stride = 2 ** max(
            source_bits, (max(len(node_sources), len(edge_sources)) - 1).bit_length()
        )
        self._widest = 2**62 // self._stride - 1

    def _own_serial(self, source: NodeSource, key: str) -> str:
        """Return SQL for the serial derived directly from a key; null unless the key is an in-range integer."""
        if not isinstance(source.rows.schema[source.key].dataType, IntegralType):
            return "bigint(NULL)"
        return f"IF({key} BETWEEN {-self._widest} AND {self._widest}, 2 * bigint({key}), NULL)"

    @ThreadSafeCachedProperty
    def _other_serials(self) -> dict[NodeSource, StagedFrame]:
        """Per-source ``key`` to ``serial`` lookup tables for non-integer and out-of-range keys.

        File statistics usually show that there are no such keys.
        """

        def assign_serials(source: NodeSource) -> StagedFrame:
            keys = source.rows.selectExpr(f"{source.key} AS key")
            if isinstance(keys.schema["key"].dataType, IntegralType):
                keys = keys.where(f"key NOT BETWEEN {-self._widest} AND {self._widest}")
            return stage(
                with_surrogate_key(keys).selectExpr("key", "2 * serial + 1 AS serial")
            )

        jobs = [partial(assign_serials, source) for source in self.node_sources]
        return dict(
            zip(
                self.node_sources,
                together(self.node_sources[0].rows.sparkSession, *jobs),
            )
        )

    def _with_serial(
        self, rows: DataFrame, source: NodeSource, key: str, serial_col: str
    ) -> DataFrame:
        """Add ``serial_col``, the serial of the ``source`` node referenced by the ``key`` column."""
        direct_serial_sql = self._own_serial(source, key)
        serial_lookup = self._other_serials[source]
        if not serial_lookup.rows:
            return rows.selectExpr("*", f"{direct_serial_sql} AS {serial_col}")
        joined = lookup_join(
            rows,
            serial_lookup.select(f"key AS {key}", f"serial AS {serial_col}"),
            key,
            "left",
        )
        return joined.withColumn(
            serial_col, F.expr(f"coalesce({direct_serial_sql}, {serial_col})")
        )

    def _node_id(self, source: NodeSource, serial_col: str) -> str:
        return f"{serial_col} * {self._stride} + {self.node_sources.index(source)}"

    def _nodes_of(self, source: NodeSource) -> DataFrame:
        rows = source.rows.select(
            F.expr(f"{source.key} AS key"),
            _property_map(source.properties).alias("props"),
        )
        labelled = self._with_serial(rows, source, "key", "serial").withColumn(
            "labels", F.lit([source.label])
        )
        return labelled.selectExpr(
            f"{self._node_id(source, 'serial')} AS node_id",
            "labels",
            "props",
            "string(key) AS source_key",
        )

    def _edges_of(self, source: EdgeSource) -> DataFrame:
        endpoints = {"src": source.source, "dst": source.target}
        key_exprs = [
            f"{endpoint.column} AS {side}_key" for side, endpoint in endpoints.items()
        ]
        rows = source.rows.selectExpr(*key_exprs, *source.properties.values())
        owner_side = next(
            (side for side, endpoint in endpoints.items() if endpoint.is_owner), None
        )
        if owner_side is None:
            rows = with_surrogate_key(rows)
        for side, endpoint in endpoints.items():
            if not endpoint.is_owner:
                rows = lookup_join(
                    rows,
                    endpoint.node.rows.selectExpr(f"{endpoint.node.key} AS {side}_key"),
                    f"{side}_key",
                    "semi",
                )
            rows = self._with_serial(
                rows, endpoint.node, f"{side}_key", f"{side}_serial"
            )
        typed_edges = rows.withColumns(
            {
                "edge_type": F.lit(source.edge_type),
                "props": _property_map(source.properties),
            }
        )
        serial_col = f"{owner_side}_serial" if owner_side else "serial"
        return typed_edges.selectExpr(
            f"{serial_col} * {self._stride} + {self.edge_sources.index(source)} AS edge_id",
            *(
                f"{self._node_id(endpoint.node, f'{side}_serial')} AS {side}_id"
                for side, endpoint in endpoints.items()
            ),
            "edge_type",
            "props",
            *(f"string({side}_key) AS {side}_key" for side in endpoints),
        )

    def nodes(self) -> DataFrame:
        """Return the node table with an extra ``source_key`` column holding the key of each node's source row."""
        return union_all(*map(self._nodes_of, self.node_sources))

    def edges(self) -> DataFrame:
        """Return the edge table with extra ``src_key`` and ``dst_key`` columns holding the original keys."""
        return union_all(*map(self._edges_of, self.edge_sources))
