"""Repair conversations for chat training using minimum-cost edits, and record the edits in an audit string.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs. Roles are
identified by their first letter. A row is kept (``K``), assigned a new role (``R``) or deleted (``D``), and empty
turns can be inserted (``I``). Cost ties are broken by the lexicographically smallest audit string.

Text stays in Spark. The search in ``edit_trails`` only sees the shape, a string with one character per row. A long
conversation is split into parts, each summarised by its minimum-cost path between every pair of states. These
summaries determine each part's entry and exit state. The parts are then repaired independently, with the same
result as repairing the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from graphdigest.llm.batches import make_arrow_udf
from graphdigest.llm.edit_trails import Move, Step, compose_steps, find_optimal_moves
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import keep, stage
from graphdigest.runtime.workers import add_library_to_worker_path

PART_ROWS = 1024
FAULTS = ("blank", "duplicate", "truncated")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)

# A shape encodes each row as its role's initial (``o`` for other roles), uppercased if the row is truncated.
_MUST_GO, _END = "-", "$"

_VALID_ROLE_PAIRS = "('su', 'ua', 'au')"
_ROW_ORDER = ("turn", "role", "opening", "digest")
_MOVES_SCHEMA = "array<struct<source: int, target: int, cost: bigint, letters: string>>"
_PLAN_SCHEMA = (
    "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something, got {self}.")


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the role that is always valid after ``state``, and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@cache
def _candidate_moves(costs: EditCosts, shape: str) -> Step:
    """List the candidate moves for one row. Inserting before a deletion, or twice consecutively, is never optimal."""
    if shape == _END:
        missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        return [
            Move(state, FINISHED, count * costs.insert, count * "I")
            for state, count in missing_turns.items()
        ]
    moves = [Move(state, state, costs.delete, "D") for state in range(FINISHED)]
    if shape == _MUST_GO:
        return moves
    initial = shape.lower()
    penalty = costs.truncated * shape.isupper()
    for state in range(FINISHED):
        for prev_state, cost, letters in (
            (state, penalty, ""),
            (_next_expected_role(state)[1], penalty + costs.insert, "I"),
        ):
            role, next_state = _next_expected_role(prev_state)
            role_matches = initial == role[0]
            moves.append(
                Move(
                    state,
                    next_state,
                    cost + costs.rerole * (not role_matches),
                    letters + ("K" if role_matches else "R"),
                )
            )
    return moves + [Move(START, AFTER_SYSTEM, penalty, "K")] * (initial == "s")


@lru_cache(maxsize=512)
def _plan_repair(
    costs: EditCosts, shape: str, entry: int, goal: int
) -> tuple[int, str, list[tuple]]:
    """Return a part's repair cost, audit string and output turns as ``(row index, new role)`` pairs.

    The index is None for an inserted turn, and the role is None if unchanged.
    """
    optimal_moves = find_optimal_moves(
        [_candidate_moves(costs, symbol) for symbol in shape], entry, goal
    )
    turns = []
    for row_index, move in enumerate(optimal_moves):
        state = move.source
        for edit in move.letters.replace("D", ""):
            role, state = _next_expected_role(state)
            turns.append(
                (None if edit == "I" else row_index, None if edit == "K" else role)
            )
    return (
        sum(move.cost for move in optimal_moves),
        "".join(move.letters for move in optimal_moves),
        turns,
    )


def _compose_part_step(costs: EditCosts, shape: str) -> Step:
    return compose_steps([_candidate_moves(costs, symbol) for symbol in shape])


def _parse_steps(steps: list[list[dict]]) -> list[Step]:
    return [[Move(**move) for move in moves] for moves in steps]


def _compose_run_step(steps: list[list[dict]]) -> Step:
    return compose_steps(_parse_steps(steps))


def _select_run_moves(steps: list[list[dict]], entry: int, goal: int) -> list[Move]:
    return find_optimal_moves(_parse_steps(steps), entry, goal)


def _map_rows(
    function: Callable[..., Any], returns: pa.DataType, arguments: pa.Array
) -> pa.Array:
    return pa.array([function(*row.values()) for row in arguments.to_pylist()], returns)


def _apply_row_udf(
    spark: SparkSession, function: Callable[..., Any], returns: str, *arguments: str
) -> Column:
    return_type = DataType.fromDDL(returns)
    return make_arrow_udf(
        spark, partial(_map_rows, function, to_arrow_type(return_type)), returns
    )(F.struct(*arguments))


def _split_into_parts(rows_df: DataFrame, part_rows: int) -> DataFrame:
    """Assign ordered part numbers to long conversations, and flag rows that duplicate a row in an earlier part."""
    sort_columns = ("key", *_ROW_ORDER)
    partitioned_df = (
        rows_df.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*sort_columns, "copy")
        .drop("copy")
    )
    numbered_df = partitioned_df.sortWithinPartitions(*sort_columns).selectExpr(
        "*", f"monotonically_increasing_id() DIV {part_rows} part"
    )
    numbered_df = keep(numbered_df)
    first_parts = numbered_df.groupBy("key", "digest").agg(
        F.min("part").alias("first_part")
    )
    last_parts = stage(numbered_df.groupBy("key").agg(F.max("part").alias("last_part")))
    joined_df = lookup_join(
        lookup_join(numbered_df, first_parts, ["key", "digest"]), last_parts, "key"
    )
    return joined_df.selectExpr(
        *numbered_df.columns,
        "part > first_part AS seen_before",
        "part = last_part AS is_last",
    )


def _group_part_rows(rows_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Aggregate each part into its sorted ``rows``, each tagged with its first ``fault``, and its ``shape``."""
    last_char = (
        r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM coalesce(text, '')), 1)"
    )
    fault = f"""CASE WHEN {last_char} = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
        WHEN {last_char} NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    is_duplicate = "seen_before OR row_number() OVER (PARTITION BY key, part, digest ORDER BY turn) > 1 AS is_repeat"
    initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"
    row_struct = f"struct({', '.join(_ROW_ORDER)}, is_repeat, {fault}, {initial}, text)"
    symbol = "CASE WHEN row.fault IS NULL THEN row.initial WHEN row.fault = 'truncated' THEN upper(row.initial) END"
    shape = f"array_join(transform(rows, row -> {symbol}), '', '{_MUST_GO}') || IF(is_last, '{_END}', '')"
    return (
        rows_df.repartition(*partition_columns)
        .selectExpr("*", is_duplicate)
        .groupBy("key", "part", "is_last")
        .agg(F.expr(f"sort_array(collect_list({row_struct})) AS rows"))
        # explode() stops Spark from collapsing a downstream Python UDF into the aggregation, which it cannot plan.
        .selectExpr("key", "part", "rows", f"explode(array({shape})) AS shape")
    )


def _resolve_boundary_states(steps: DataFrame, run_length: int) -> DataFrame:
    """Return the ``entry`` and ``goal`` state of every part, given its ``moves``.

    If a conversation has too many parts for one row, runs of parts are first composed and resolved recursively.
    """
    spark, steps = steps.sparkSession, keep(steps)
    fits_single_run = (
        steps.groupBy("key").count().where(F.col("count") > run_length).isEmpty()
    )
    by_run = steps.groupBy(
        "key",
        F.expr("0L" if fits_single_run else f"part DIV {run_length}").alias("run"),
    )
    runs_df = by_run.agg(
        F.expr("sort_array(collect_list(struct(part, moves))) AS steps")
    ).withColumnRenamed("run", "part")
    if fits_single_run:
        runs_df = runs_df.selectExpr("*", f"{START} AS entry", f"{FINISHED} AS goal")
    else:
        composed_df = runs_df.select(
            "key",
            "part",
            _apply_row_udf(
                spark, _compose_run_step, _MOVES_SCHEMA, "steps.moves"
            ).alias("moves"),
        )
        runs_df = runs_df.join(
            _resolve_boundary_states(composed_df, run_length), ["key", "part"]
        )
    resolved_df = runs_df.withColumn(
        "chosen",
        _apply_row_udf(
            spark, _select_run_moves, _MOVES_SCHEMA, "steps.moves", "entry", "goal"
        ),
    )
    states = "zip_with(steps, chosen, (step, move) -> struct(step.part, move.source, move.target))"
    return keep(
        resolved_df.selectExpr("key", f"inline({states}) AS (part, entry, goal)")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    plan = _apply_row_udf(
        parts.sparkSession,
        partial(_plan_repair, costs),
        _PLAN_SCHEMA,
        "shape",
        "entry",
        "goal",
    )
    source_row = "get(rows, new.row)"
    turn_struct = f"struct({source_row}.turn AS turn, coalesce(new.role, {source_row}.role) AS role, coalesce({source_row}.text, '') AS text)"
    is_illegal = (
        f"get(rows, place - 1).initial || row.initial NOT IN {_VALID_ROLE_PAIRS}"
    )
    return parts.withColumn("plan", plan).selectExpr(
        "key.conv_id",
        "part",
        "is_whole",
        f"transform(plan.turns, new -> {turn_struct}) AS turns",
        "plan.cost",
        "plan.audit",
        *(
            f"size(filter(rows, row -> row.fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        f"size(filter(rows, (row, place) -> {is_illegal})) AS illegal",
        "size(array_distinct(array_compact(rows.turn))) AS numbered",
        "struct(array_min(rows.turn) AS turn, rows[0].initial) AS opens",
        "struct(array_max(rows.turn) AS turn, element_at(rows, -1).initial) AS closes",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, and return one row per ``conv_id`` and ``part``.

    Each part holds its repaired ``turns`` (``turn``, null if inserted, ``role`` and ``text``) and the columns that
    ``build_repair_reports`` needs. A conversation of at most ``part_rows`` rows is a single part flagged
    ``is_whole``, and its text is shuffled once. Parts of a longer conversation are ordered by ascending ``part``.
    Persist the result before reading it more than once.

    Each row gets the first fault that applies: ``blank`` if its text is null or only whitespace, ``duplicate`` if an
    earlier row has the same role and text, or ``truncated`` if it does not end in one of ``.!?``. Blank and duplicate
    rows are always deleted. Rows are ordered by ``turn``, nulls first, with ties broken by role and then
    deterministically by text. A null role never matches an expected role, and all rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input yields an empty result.
    """
    if part_rows < 2:
        raise ValueError("A part must hold at least two rows.")
    rows_df = turns.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) turn",
        "string(role) role",
        "string(text) text",
    )
    rows_df = rows_df.selectExpr(
        "*",
        "left(text, 64) AS opening",
        "unhex(sha2(to_json(struct(role, text)), 256)) AS digest",
    )
    long_keys = stage(
        rows_df.groupBy("key").count().where(F.col("count") > part_rows).drop("count")
    )
    short_df = lookup_join(rows_df, long_keys, "key", "anti").selectExpr(
        "*", "0L AS part", "false AS seen_before", "true AS is_last"
    )
    parts = _group_part_rows(short_df, "key").selectExpr(
        "*", f"{START} AS entry", f"{FINISHED} AS goal", "true AS is_whole"
    )
    if long_keys.rows:
        long_parts = keep(
            _group_part_rows(
                _split_into_parts(
                    lookup_join(rows_df, long_keys, "key", "semi"), part_rows
                ),
                "key",
                "part",
            )
        )
        moves = _apply_row_udf(
            turns.sparkSession,
            partial(_compose_part_step, costs),
            _MOVES_SCHEMA,
            "shape",
        ).alias("moves")
        resolved_df = long_parts.join(
            _resolve_boundary_states(
                long_parts.select("key", "part", moves), part_rows
            ),
            ["key", "part"],
        )
        parts = union_all(parts, resolved_df.selectExpr("*", "false AS is_whole"))
    return _repair_parts(parts, costs)


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Return data quality counts and the repair ``cost`` and ``audit`` for each ``conv_id``.

    ``gaps`` counts missing turn numbers between the minimum and maximum. ``blank``, ``duplicate`` and
    ``truncated`` count rows, and ``illegal`` counts invalid role transitions between adjacent rows.
    """
    lagged_df = parts.selectExpr(
        "*", "lag(closes) OVER (PARTITION BY conv_id ORDER BY part) AS before"
    )
    turn_span = "CAST(max(closes.turn) AS decimal(20)) - min(opens.turn) + 1"
    distinct_turns = "sum(numbered) - count_if(before.turn = opens.turn)"
    return lagged_df.groupBy("conv_id").agg(
        F.expr(
            f"bigint(least(coalesce({turn_span} - ({distinct_turns}), 0), {2**63 - 1})) AS gaps"
        ),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        F.expr(
            f"sum(illegal) + count_if(before.initial || opens.initial NOT IN {_VALID_ROLE_PAIRS}) AS illegal"
        ),
        F.sum("cost").alias("cost"),
        F.expr(
            "array_join(sort_array(collect_list(struct(part, audit))).audit, '') AS audit"
        ),
    )


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch["conv_id"], batch["lines"]))
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        digest = hashlib.sha256()
        for index, lines in enumerate(
            filter(None, (lines.as_py() for _, lines in conv_rows))
        ):
            digest.update(b"\n" + lines if index else lines)
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "sha256": [digest.hexdigest()]}
        )


def transcript_digests(parts: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the repaired turns as ``role:text`` lines for each ``conv_id``, for deduplication.

    Hashing is sequential, so the parts of a long conversation are streamed through one task, a batch at a time.
    """
    lines = r"binary(array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')) AS lines"
    transcripts = parts.selectExpr("conv_id", "part", "is_whole", lines)
    single_part_digests = transcripts.where("is_whole").selectExpr(
        "conv_id", "sha2(lines, 256) AS sha256"
    )
    add_library_to_worker_path(parts.sparkSession)
    sorted_parts = (
        transcripts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(_hash_transcripts, single_part_digests.schema)
    )
