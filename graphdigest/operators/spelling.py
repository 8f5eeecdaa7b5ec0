"""Spelling suggestions for unmatched interests, using indexed names at edit distance 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.interests import NAME_KEY, filter_add_events
from graphdigest.runtime.joins import (
    get_parallelism,
    many_to_many_join,
    lookup_join,
    semi_join,
)
from graphdigest.runtime.staging import StagedFrame, keep, stage

# Short names are split into single code points and longer names into pairs. Very long names use wider
# segments to keep the cost per name linear in its length.
SHORT_NAME_LENGTH = 8
MAX_SEGMENTS = 64


def _with_signatures(names: DataFrame, text_col: str) -> DataFrame:
    """Split a name of ``size`` code points into segments, and hash the prefix and suffix of ``text_col`` around each.

    A single edit affects one segment and leaves its prefix and suffix unchanged. A misspelled name therefore
    shares a signature with the indexed name, while names that only start or end alike do not.
    """
    num_segments = f"least(greatest(size, 1), greatest(size div 2, {SHORT_NAME_LENGTH}), {MAX_SEGMENTS})"
    prefix = f"left({text_col}, int(piece * size div {num_segments}))"
    suffix = f"right({text_col}, int(size - (piece + 1) * size div {num_segments}))"
    segments = names.selectExpr(
        "*", f"explode(sequence(0L, {num_segments} - 1)) AS piece"
    )
    return segments.selectExpr(
        "* EXCEPT (size, piece)",
        f"xxhash64(label, size, piece, {prefix}, {suffix}) AS signature",
    )


def suggest_spellings(events: DataFrame, index: StagedFrame) -> DataFrame:
    """Return ``event_id``, ``suggestion`` and ``node_count`` for unmatched add events with names at edit distance 1."""
    add_events = filter_add_events(events).where(
        "label IS NOT NULL AND name_key IS NOT NULL"
    )
    unmatched_adds = lookup_join(add_events, index, NAME_KEY, "anti")
    unmatched_names = keep(
        unmatched_adds.selectExpr("event_id", "label", "name_key AS typed").distinct()
    )
    distinct_names = (
        unmatched_names.drop("event_id")
        .distinct()
        .repartition(get_parallelism(events.sparkSession), "typed")
    )
    candidate_lengths = distinct_names.selectExpr(
        "*",
        "explode(sequence(greatest(length(typed) - 1, 0), length(typed) + 1)) AS size",
    )
    query_signatures = _with_signatures(candidate_lengths, "typed")
    index_signatures = _with_signatures(
        index.frame.selectExpr("*", "length(name_key) AS size"), "name_key"
    )
    candidates = stage(
        semi_join(
            index_signatures,
            stage(query_signatures.selectExpr("signature")),
            "signature",
        )
    )
    suggestions = (
        many_to_many_join(
            query_signatures, candidates, ["label", "signature"], scatter=False
        )
        .where("levenshtein(typed, name_key, 1) = 1")
        .drop("signature")
        .distinct()
        .groupBy("label", "typed")
        .agg(
            F.expr("min(actual_name) AS suggestion"),
            F.expr("sum(node_count) AS node_count"),
        )
    )
    return lookup_join(unmatched_names, suggestions, ["label", "typed"]).selectExpr(
        "event_id", "suggestion", "node_count"
    )
