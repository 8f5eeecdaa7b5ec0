"""Mix sources to target weights according to a curriculum.

A source's schedule lists its weight at evenly spaced points from the start to the end of training, with linear
interpolation in between. The integral of the schedule determines the source's share of the mix. Its running integral
is the source's cumulative demand for words, and each document is positioned where that demand reaches its word offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.columns import let, null_last_key, pack_row, unpack_row, words
from graphdigest.llm.ranges import range_count, sum_before
from graphdigest.operators.ranking import with_global_row_number
from graphdigest.runtime.joins import broadcast_if_small, lookup_join
from graphdigest.runtime.staging import StagedFrame, keep, scratch_folder, stage

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

# A document is long if it exceeds 1 / LONG_DOCS_PER_SOURCE of its source, so each source has fewer than this many.
LONG_DOCS_PER_SOURCE = 256


def _schedule_curve(schedule: Schedule) -> Column:
    """Return a struct of the schedule's ``weights``, their cumulative integral (``demand``) and the mean ``weight``."""
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            f"A schedule needs at least one weight, and none may be negative: {schedule}."
        )
    weights = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    demand = list(
        accumulate(((start + end) / 2 for start, end in pairwise(weights)), initial=0.0)
    )
    fields = {
        "weights": weights,
        "demand": demand,
        "weight": demand[-1] / (len(weights) - 1),
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _with_schedule_curves(sources: DataFrame, schedules: Schedules) -> DataFrame:
    if isinstance(schedules, Mapping):
        source_keys = F.array(*(null_last_key(F.lit(name)) for name in schedules))
        curves_by_source = F.map_from_arrays(
            source_keys, F.array(*map(_schedule_curve, schedules.values()))
        )
        curve = F.coalesce(
            F.try_element_at(curves_by_source, "origin"), _schedule_curve([0])
        )
    else:
        sources = with_global_row_number(sources, ["origin"])
        curve = F.get(
            F.array(*map(_schedule_curve, schedules)),
            F.expr(f"int((place - 1) % {len(schedules)})"),
        )
    return sources.withColumn("curve", curve).select("origin", "source_size", "curve.*")


def _words_per_weight(sources: DataFrame, share: float, max_repeats: int) -> float:
    """Return the word budget per unit weight, redistributing the excess of capped sources until no more are capped."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * rate > F.col("source_size") * max_repeats
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 15)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return rate
        rate = (share * total_size - capped_size * max_repeats) / float(uncapped_weight)
        prev_n_capped = n_capped


def _position_at_fraction(fraction: Column) -> Column:
    """Return the training position (0 to 1) where a source's demand reaches a positive ``fraction`` of its target."""
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = fraction * F.element_at(demand, -1)

    def interpolate(step: Column) -> Column:
        w_start = weights[step]
        w_end = weights[step + 1]
        remaining = target_demand - demand[step]
        w_target = F.sqrt(
            F.greatest(
                w_start * w_start + 2 * (w_end - w_start) * remaining, F.lit(0.0)
            )
        )
        return (step + 2 * remaining / (w_start + w_target)) / (F.size(weights) - 1)

    return let(
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1,
        interpolate,
    )


def _training_positions(max_repeats: int) -> Column:
    """Return a training position for each pass over the source where the document's midpoint is within the target."""
    midpoint = F.col("cell_start") + F.col("start_in_cell") + F.col("size") / 2
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda n: n * F.col("source_size") + midpoint,
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    return F.transform(
        sampled, lambda offset: _position_at_fraction(offset / F.col("target"))
    )


def _assign_shuffle_cells(docs: DataFrame, seed: int) -> DataFrame:
    """Assign documents to ranges of a seeded hash, so that no single task computes all offsets of a large source."""
    shuffle_key = F.xxhash64("doc_id", "text", F.lit(seed))
    cell = F.shiftright(
        F.shiftright(shuffle_key, 32) * range_count(docs.sparkSession), 32
    )
    return pack_row(
        docs,
        origin=null_last_key("source"),
        size=F.size(words()).cast("long"),
        draw=shuffle_key,
        cell=cell,
    )


def _place_long_documents(sizes: DataFrame, sources: StagedFrame) -> StagedFrame:
    """Assign long documents a ``new_cell`` before or after all others, so the target cutoff falls among short ones.

    Long documents are checked in shuffled order against ``rest``, the word budget of the last pass over their source.
    A document goes first if it fits that budget and either keeps long documents within their proportional share or
    is needed to fill the budget.
    """
    long_docs = lookup_join(sizes, sources, "origin").where(
        f"size * {LONG_DOCS_PER_SOURCE} > source_size"
    )
    grouped_docs = long_docs.groupBy(
        "origin", "source_size", F.expr("target % source_size AS rest"), "draw", "size"
    )
    docs_by_source = (
        grouped_docs.agg(F.sum("size").alias("words"))
        .groupBy("origin", "source_size", "rest")
        .agg(
            F.expr("sort_array(collect_list(struct(draw, size, words))) AS docs"),
            F.expr("sum(words) AS long_words"),
        )
    )
    should_select = """head.words + doc.words / 2 <= rest * long_words / source_size
        OR head.words + source_size - long_words < rest"""
    selected_keys = f"""aggregate(docs, struct(0L AS words, CAST(array() AS array<bigint>) AS draws), (head, doc) -> IF(
        head.words + doc.words <= rest AND ({should_select}),
        struct(head.words + doc.words AS words, array_append(head.draws, doc.draw) AS draws), head)).draws AS firsts"""
    # Order the trailing documents by ascending size, since the first of them may still be sampled.
    new_cell = f"IF(array_contains(firsts, draw), -1, size) * {range_count(sizes.sparkSession)} AS new_cell"
    placements = docs_by_source.selectExpr("origin", "docs", selected_keys).selectExpr(
        "origin", "firsts", "inline(docs)"
    )
    return stage(placements.selectExpr("origin", "draw", "size", new_cell))


def _reassign_cells(rows: DataFrame, long_docs: StagedFrame) -> DataFrame:
    joined = lookup_join(rows, long_docs, ["origin", "draw", "size"], "left")
    return joined.withColumn("cell", F.coalesce("new_cell", "cell")).drop("new_cell")


def _build_mix_plan(
    rows: DataFrame, schedules: Schedules, share: float, max_repeats: int
) -> DataFrame:
    if not schedules or share < 0 or max_repeats < 1:
        raise ValueError(
            "A mix needs a schedule, a share of at least 0 and at least one pass over a source."
        )
    with scratch_folder(rows.sparkSession) as scratch:
        sizes = keep(rows.select("origin", "cell", "draw", "size"), scratch)
        sources = stage(
            _with_schedule_curves(
                sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
                schedules,
            )
        )
        rate = _words_per_weight(sources.frame, share, max_repeats)
        target = F.least(
            F.col("weight") * rate, F.col("source_size") * float(max_repeats)
        )
        sources = stage(sources.frame.withColumn("target", target))
        long_docs = _place_long_documents(
            sizes, sources.select("origin", "source_size", "target")
        )
        cells = (
            _reassign_cells(sizes, long_docs)
            .groupBy("origin", "cell")
            .agg(F.sum("size").alias("cell_size"))
        )
        cell_offsets = cells.select(
            "origin",
            "cell",
            sum_before("cell_size", ["cell"], ["origin"]).alias("cell_start"),
        )
        layout = stage(lookup_join(cell_offsets, sources, "origin"))
    return (
        _reassign_cells(rows, long_docs)
        .withColumn(
            "start_in_cell", sum_before("size", ["draw", "size"], ["origin", "cell"])
        )
        .join(broadcast_if_small(layout), ["origin", "cell"], "left")
        .withColumn("positions", _training_positions(max_repeats))
    )


def plan_mix(
    docs: DataFrame,
    schedules: Schedules,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the ``source``, and the training ``positions``.

    The ``text`` column is dropped after counting words to avoid shuffling it.

    ``schedules`` maps sources to their schedules; omitted sources get zero weight. A list of schedules is instead
    assigned round-robin to the sources in code point order. Null is treated as a separate source and sorts last.

    The targets sum to ``share`` of all words, but each is capped at ``max_repeats`` times its source's size. A source
    is shuffled by ``seed`` and repeated as needed, so it misses its target by at most half a document. Its few long
    documents are placed first or last, so that short documents, where available, fill the rest of the target.
    A document gets one position from 0 to 1 each time it is sampled; documents without words are never sampled.
    Duplicate rows are treated as separate, consecutive documents. The plan does not depend on partitioning.
    Added columns replace input columns of the same name. Empty input returns no rows.
    """
    rows = _assign_shuffle_cells(docs, seed).withColumn(
        "row", F.col("row").dropFields("text")
    )
    return unpack_row(
        _build_mix_plan(rows, schedules, share, max_repeats),
        "size",
        "source_size",
        "target",
        "positions",
    )


def mix_sources(
    docs: DataFrame,
    schedules: Schedules,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    with_position: bool = False,
) -> DataFrame:
    """Return each document once per position assigned by ``plan_mix``, range-partitioned and sorted by ``position``.

    Ties are broken by source. When the result is written, file name order matches training order.
    All input columns are preserved; ``with_position`` adds or replaces the ``position`` column. Edge cases are handled
    as in ``plan_mix``. Empty input returns no rows.
    """
    plan = _build_mix_plan(
        _assign_shuffle_cells(docs, seed), schedules, share, max_repeats
    )
    sampled = plan.selectExpr("row", "origin", "explode(positions) AS position")
    return unpack_row(
        sampled.orderBy("position", "origin"), *(["position"] if with_position else [])
    )
