"""Validate graph dump lines and compare snapshots.

A line is rejected for the first reason that applies: ``malformed``, ``unknown_kind``, ``incomplete``,
``duplicate`` (an earlier well-formed line has the same kind and id) or ``dangling`` (an edge to a missing node).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.properties import sorted_properties
from graphdigest.functions.records import (
    IDENTITY_FIELDS,
    RECORD_FIELDS,
    parse_record,
    record_validation_error,
    record_properties,
)
from graphdigest.operators.adjacency import GRAPH_COLUMN
from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, stage

# Emits one row for the element that a line defines, plus one for each edge endpoint.
ID_REFERENCES_SQL = """inline(IF(kind = 'edge',
    array((true, element_id AS id, true), (false, src_id AS id, false), (false, dst_id AS id, false)),
    array((false, element_id AS id, true))
)) AS (about_edge, about_id, defines)"""


def _parse_lines(lines: DataFrame, fields: str) -> DataFrame:
    parsed = lines.withColumn("record", parse_record("line_text", fields))
    return parsed.withColumn("reason", record_validation_error("record")).selectExpr(
        "*",
        "record.kind",
        "record.id AS element_id",
        "IF(record.kind = 'edge', record.src, NULL) AS src_id",
        "IF(record.kind = 'edge', record.dst, NULL) AS dst_id",
    )


def line_heads(lines: DataFrame) -> DataFrame:
    """Replace each line's text with its kind and ids, plus a rejection ``reason`` if row-level validation fails."""
    return _parse_lines(lines, IDENTITY_FIELDS).drop("record", "line_text")


def parse_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse lines into the ``line_heads`` columns plus ``labels``, ``edge_type`` and ``props``."""
    return (
        _parse_lines(lines, RECORD_FIELDS)
        .withColumn("props", record_properties("record"))
        .selectExpr(
            "* EXCEPT (record)" if keep_text else "* EXCEPT (record, line_text)",
            "IF(kind = 'node', coalesce(record.labels, array()), NULL) AS labels",
            "IF(kind = 'edge', record.type, NULL) AS edge_type",
        )
    )


@dataclass(frozen=True)
class ValidatedLines:
    """Dump lines and their validation results. The ``per`` columns identify each line's source file."""

    lines: DataFrame
    per: Sequence[str]
    parsed: DataFrame
    faults: StagedFrame

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their text and ``reason``."""
        return lookup_join(self.lines, self.faults, [*self.per, "line_id"])

    def records(self) -> DataFrame:
        """Return all parsed lines with their rejection ``reason``, which is null for valid lines."""
        return lookup_join(
            self.parsed.drop("reason"), self.faults, [*self.per, "line_id"], "left"
        )

    def kept(self) -> DataFrame:
        """Return the parsed lines that passed validation."""
        return self.records().where("reason IS NULL")


def check_lines(
    lines: DataFrame,
    scratch: Folder,
    file_cols: Sequence[str] = (GRAPH_COLUMN,),
    find_known_nodes: Callable[[StagedFrame], DataFrame] | None = None,
    parse: Callable[[DataFrame], DataFrame] = parse_lines,
) -> ValidatedLines:
    """Validate each file independently. Lines are parsed once; pass ``line_heads`` as ``parse`` if only ids are needed.

    Parsed records are written to Parquet in ``scratch``, so the checks do not read labels or properties.
    ``find_known_nodes`` receives the ``node_id`` values missing from each file and returns those that edges may
    still reference.

    Only ids are shuffled, never text. One aggregation counts the definitions of each id, and only the few duplicate
    or undefined ids are joined back, so neither hub nodes nor heavily duplicated ids cause skew.
    """
    parsed = keep(parse(lines), scratch)
    references = parsed.where("reason IS NULL").selectExpr(
        *file_cols, "line_id", ID_REFERENCES_SQL
    )
    element_key = [*file_cols, "about_edge", "about_id"]
    definition_counts = references.groupBy(*element_key).agg(
        F.expr("count_if(defines) AS definitions"),
        F.expr("min(IF(defines, line_id, NULL)) AS first_line"),
    )
    invalid_ids = stage(definition_counts.where("definitions != 1"))
    if find_known_nodes is not None:
        known_nodes = find_known_nodes(
            invalid_ids.where("definitions = 0").select(
                *file_cols, "about_id AS node_id"
            )
        )
        resolved_ids = known_nodes.selectExpr(
            *file_cols, "false AS about_edge", "node_id AS about_id"
        )
        invalid_ids = stage(
            lookup_join(invalid_ids.frame, resolved_ids, element_key, "anti")
        )
    integrity_errors = (
        lookup_join(references, invalid_ids, element_key)
        .where("definitions = 0 OR (defines AND line_id > first_line)")
        .groupBy(*file_cols, "line_id")
        .agg(F.expr("IF(bool_or(defines), 'duplicate', 'dangling') AS reason"))
    )
    row_errors = parsed.where("reason IS NOT NULL").selectExpr(
        *file_cols, "line_id", "reason"
    )
    return ValidatedLines(
        lines, file_cols, parsed, stage(union_all(row_errors, integrity_errors))
    )


def diff_elements(old: DataFrame, new: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``kind``, ``element_id`` and ``change_type`` for elements that differ between two sets of valid records."""
    join_keys = [*group_cols, "kind", "element_id"]
    content = F.struct("labels", "src_id", "dst_id", "edge_type", sorted_properties())
    joined = old.select(*join_keys, content.alias("old")).join(
        new.select(*join_keys, content.alias("new")), join_keys, "full"
    )
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return joined.where("NOT old <=> new").selectExpr(
        *join_keys, f"{change_expr} AS change_type"
    )


def diff_rules(old: DataFrame, new: DataFrame, *group_cols: str) -> DataFrame:
    """Return every rule in either set with its ``status`` and its old and new confidence and lift."""
    join_keys = [*group_cols, "antecedent", "consequent"]
    before = old.selectExpr(
        *join_keys, "confidence AS old_confidence", "lift AS old_lift"
    )
    after = new.selectExpr(
        *join_keys, "confidence AS new_confidence", "lift AS new_lift"
    )
    status_expr = "CASE WHEN old_lift IS NULL THEN 'appeared' WHEN new_lift IS NULL THEN 'vanished' ELSE 'kept' END"
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys,
        f"{status_expr} AS status",
        "old_confidence",
        "old_lift",
        "new_confidence",
        "new_lift",
    )
