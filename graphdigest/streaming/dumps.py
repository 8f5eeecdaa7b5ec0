"""Streaming ingestion of dump lines, which may arrive out of order.

A validation result can change: a dangling edge becomes valid once its nodes arrive, and a valid line becomes
a duplicate when an earlier one arrives late. Each batch is therefore validated together with only the stored
lines it can affect. To support this, valid elements are stored with their source line, and a dangling edge is
indexed by its own id and the ids of its endpoints.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.operators.dumps import check_lines, line_heads, parse_lines
from graphdigest.plans.loading import QUARANTINE
from graphdigest.runtime.joins import semi_join_with_pushdown, union_all
from graphdigest.runtime.staging import scratch_folder, stage
from graphdigest.sources.dump_files import DUMP_SUFFIX
from graphdigest.sources.store import DELETED_COLUMN, Store, upsert
from graphdigest.streaming.batches import into_store

NODES = "dump_nodes"
EDGES = "dump_edges"
PENDING_LINES = "waiting_lines"

_FILE_KEY = ("dataset", "file_name")
_LINE_COLUMNS = (*_FILE_KEY, "line_id", "line_text")
_ELEMENT_KEY = (*_FILE_KEY, "about_edge", "about_id")
_EDGE_AND_ENDPOINTS_SQL = (
    "stack(3, true, element_id, false, src_id, false, dst_id) AS (about_edge, about_id)"
)


def _get_lines_to_revalidate(batch: DataFrame, store: Store) -> DataFrame:
    """Return the stored lines that define, or are pending on, an element defined in the batch."""
    batch_keys = line_heads(batch).selectExpr(
        *_FILE_KEY, "kind = 'edge' AS about_edge", "element_id AS about_id", "reason"
    )
    valid_keys = stage(batch_keys).where("reason IS NULL")

    def read_affected_rows(table: str, *key_exprs: str) -> DataFrame:
        return store.read_part(
            table,
            lambda rows: semi_join_with_pushdown(
                rows.selectExpr("*", *key_exprs), valid_keys, _ELEMENT_KEY
            ),
        )

    pending_lines = stage(store.read_matching(PENDING_LINES, valid_keys, _ELEMENT_KEY))
    return union_all(
        read_affected_rows(NODES, "false AS about_edge", "node_id AS about_id"),
        read_affected_rows(EDGES, "true AS about_edge", "edge_id AS about_id"),
        store.read_matching(QUARANTINE, pending_lines, [*_FILE_KEY, "line_id"]),
    ).selectExpr(*_LINE_COLUMNS)


def _ingest_batch(batch: DataFrame, store: Store) -> None:
    lines = batch.selectExpr(*_LINE_COLUMNS, "false AS reopened")
    lookup_nodes = None
    if NODES in store:
        combined_lines = union_all(
            lines,
            _get_lines_to_revalidate(batch, store).selectExpr("*", "true AS reopened"),
        )
        lines = combined_lines.groupBy(*_LINE_COLUMNS).agg(
            F.expr("bool_or(reopened) AS reopened")
        )
        lookup_nodes = partial(store.read_matching, NODES, on=[*_FILE_KEY, "node_id"])
    with scratch_folder(batch.sparkSession) as scratch:
        _upsert_records(
            check_lines(
                lines,
                scratch,
                _FILE_KEY,
                lookup_nodes,
                partial(parse_lines, keep_text=True),
            ).records(),
            store,
        )


def _upsert_records(records: DataFrame, store: Store) -> None:
    node_updates = records.where("kind = 'node' AND reason IS NULL").selectExpr(
        *_LINE_COLUMNS, "element_id AS node_id", "labels", "props"
    )
    edge_updates = records.where(
        "kind = 'edge' AND (reason IS NULL OR reason = 'dangling')"
    ).selectExpr(
        *_LINE_COLUMNS,
        "element_id AS edge_id",
        "src_id",
        "dst_id",
        "edge_type",
        "props",
        f"reason IS NOT NULL AS {DELETED_COLUMN}",
    )
    quarantine_updates = records.where("reason IS NOT NULL OR reopened").selectExpr(
        *_LINE_COLUMNS,
        "reason",
        "element_id",
        "src_id",
        "dst_id",
        f"reason IS NULL AS {DELETED_COLUMN}",
    )
    pending_updates = records.where(
        "kind = 'edge' AND (reason = 'dangling' OR reopened)"
    ).selectExpr(
        *_FILE_KEY,
        _EDGE_AND_ENDPOINTS_SQL,
        "line_id",
        f"reason IS DISTINCT FROM 'dangling' AS {DELETED_COLUMN}",
    )
    store.commit(
        **{
            NODES: upsert(node_updates, *_FILE_KEY, "node_id"),
            EDGES: upsert(edge_updates, *_FILE_KEY, "edge_id"),
            QUARANTINE: upsert(quarantine_updates, *_FILE_KEY, "line_id"),
            PENDING_LINES: upsert(
                pending_updates.distinct(),
                *_FILE_KEY,
                "about_id",
                "about_edge",
                "line_id",
            ),
        }
    )


def ingest_dumps(lines: DataFrame, output: str) -> DataStreamWriter:
    """Ingest a stream of dump lines, maintaining the nodes, edges and rejected lines of each dump."""
    return into_store(
        lines.where(f"endswith(file_name, '{DUMP_SUFFIX}')"), output, _ingest_batch
    )


def snapshot_status(store: Store) -> DataFrame:
    """Count the nodes, edges and rejected lines per dump, and flag each dataset's latest dump as ``is_current``."""
    count_tables = {
        "node_count": NODES,
        "edge_count": EDGES,
        "rejected_lines": QUARANTINE,
    }
    rows = union_all(
        *(
            store.read(table, "dataset string, file_name string").selectExpr(
                *_FILE_KEY, f"1 AS {column}"
            )
            for column, table in count_tables.items()
        )
    )
    dump_counts = rows.groupBy(*_FILE_KEY).agg(
        *(F.expr(f"count({column}) AS {column}") for column in count_tables)
    )
    return dump_counts.selectExpr(
        "*", "file_name = max(file_name) OVER (PARTITION BY dataset) AS is_current"
    )
