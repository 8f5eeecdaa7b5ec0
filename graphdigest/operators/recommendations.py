"""Interest recommendations based on item-to-item co-occurrence.

For each interest, the model computes the fraction of its users who also have each other interest. Candidates are
ranked by the maximum of that fraction over the user's own interests, however rare those interests are.

Every user contributes to every pair of their interests, but pairs are not enumerated for wide users (those with very
many interests, such as a shared kiosk). Interests with the same set of wide users are grouped into a bundle, and
those users are counted once per pair of bundles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.ranking import top_n_per_group, with_global_row_number
from graphdigest.runtime.joins import many_to_many_join, lookup_join, union_all
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, keep, stage, stage_parts

# Users with more interests than this are wide. This affects how their pairs are counted, but never the result.
WIDE_USER_THRESHOLD = 128

# Added to an interest's user count to down-weight chance co-occurrences among few users.
SHRINKAGE = 5

_SCORE = f"together / (holders + {SHRINKAGE})"


def hold_out_latest(interests: DataFrame, folds: int = 5) -> DataFrame:
    """Drop the latest ``added`` interest of each user who has more than one and whose id is a multiple of ``folds``."""
    test_users = interests.where(f"user_id % {folds} = 0").groupBy("user_id")
    holdout = test_users.agg(
        F.expr("max(added).event_id AS hidden"), F.expr("count(*) AS held")
    ).where("held > 1")
    keyed_interests = interests.selectExpr("*", "added.event_id AS hidden")
    return lookup_join(
        keyed_interests, holdout.selectExpr("hidden"), "hidden", "anti"
    ).drop("hidden")


def _rank_by_popularity(interests: DataFrame) -> DataFrame:
    """Assign each distinct interest a 1-based ``item`` id, in descending order of user count (``holders``)."""
    items = keep(interests.groupBy("label", "name").agg(F.expr("count(*) AS holders")))
    return with_global_row_number(
        items, ["-holders", "label", "name"]
    ).withColumnRenamed("place", "item")


def _count_cooccurrences(user_items: StagedFrame, column: str) -> DataFrame:
    """Count the users per (``own_<column>``, ``column``) pair as ``together``, including self-pairs."""
    pairs = many_to_many_join(
        user_items.select("user_id", f"{column} AS own_{column}"),
        user_items.select("user_id", column),
        "user_id",
    )
    return pairs.groupBy(f"own_{column}", column).agg(F.expr("count(*) AS together"))


def _join_top_candidates(
    user_keys: DataFrame, candidates: DataFrame, key: str, order: list[str], top_n: int
) -> DataFrame:
    """Join each user row on ``key`` to the candidates that could rank in its ``top_n``, ascending by ``order``.

    A user already has at most ``held_count`` of a key's candidates, so only that many extra ranks are needed.
    """
    ranked = stage(with_global_row_number(keep(candidates), [key, *order]))
    key_ranges = ranked.frame.groupBy(key).agg(
        F.expr("min(place) AS head"), F.expr("max(place) AS tail")
    )
    positions_sql = (
        f"explode(sequence(head, least(tail, head + held_count + {top_n}))) AS place"
    )
    positions = lookup_join(user_keys, key_ranges, key).selectExpr(
        f"* EXCEPT ({key}, head, tail)", positions_sql
    )
    return lookup_join(positions, ranked, "place").drop(key, "place")


def _cooccurrence_scores(
    user_items: StagedFrame, pairs: DataFrame, top_n: int
) -> DataFrame:
    """Return ``user_id``, ``item`` and ``score`` for each enumerated pair that could rank in a user's ``top_n``."""
    user_keys = user_items.frame.withColumnRenamed("item", "own_item")
    candidates = _join_top_candidates(
        user_keys, pairs, "own_item", ["-together", "item"], top_n
    )
    return candidates.selectExpr("user_id", "item", f"{_SCORE} AS score")


def _assign_bundles(wide_user_items: StagedFrame) -> StagedFrame:
    """Map each ``item`` of a wide user to its ``bundle``: the lowest item id with the same set of wide users."""
    item_users = keep(
        wide_user_items.frame.groupBy("item").agg(
            F.expr("sort_array(collect_list(user_id)) AS users")
        )
    )
    bundle_ids = item_users.groupBy("users").agg(F.expr("min(item) AS bundle"))
    return stage(lookup_join(item_users, bundle_ids, "users").drop("users"))


def _add_wide_user_counts(
    pairs: DataFrame, bundles: StagedFrame, bundle_pairs: StagedFrame
) -> DataFrame:
    """Add the number of wide users who have both items to each enumerated pair's co-occurrence count."""
    pairs = lookup_join(
        pairs,
        bundles.select("item AS own_item", "bundle AS own_bundle"),
        "own_item",
        "left",
    )
    pairs = lookup_join(pairs, bundles, "item", "left")
    pairs = lookup_join(
        pairs,
        bundle_pairs.select("own_bundle", "bundle", "together AS wide"),
        ["own_bundle", "bundle"],
        "left",
    )
    return pairs.selectExpr(
        "own_item", "item", "together + coalesce(wide, 0) AS together"
    )


def _bundle_scores(
    user_items: StagedFrame, bundles: StagedFrame, bundle_pairs: StagedFrame, top_n: int
) -> DataFrame:
    """Like ``_cooccurrence_scores``, but count only wide users. This is the full score for non-enumerated pairs.

    Items in a bundle tie on score and are ordered by item id, so no item in a later bundle outranks its first item.
    """
    by_user_bundle = lookup_join(user_items.frame, bundles, "item").groupBy(
        "user_id", "held_count", F.expr("bundle AS own_bundle")
    )
    user_keys = by_user_bundle.agg(F.expr("min(holders) AS holders"))
    candidates = _join_top_candidates(
        user_keys, bundle_pairs.frame, "own_bundle", ["-together", "bundle"], top_n
    )
    scored = candidates.groupBy("user_id", "held_count", "bundle").agg(
        F.expr(f"max({_SCORE}) AS score")
    )
    return _join_top_candidates(
        scored, bundles.frame, "bundle", ["item"], top_n
    ).selectExpr("user_id", "item", "score")


def _score_candidates(user_items: DataFrame, top_n: int, wide_above: int) -> DataFrame:
    """Return ``user_id``, ``item`` and ``score`` rows. For each of a user's top items, the maximum score is exact."""
    item_counts = user_items.groupBy("user_id").agg(F.expr("count(*) AS held_count"))
    predicates = ALL_ROWS, f"held_count <= {wide_above}", f"held_count > {wide_above}"
    all_user_items, narrow_user_items, wide_user_items = stage_parts(
        lookup_join(user_items, item_counts, "user_id"), *predicates
    )
    pairs = _count_cooccurrences(narrow_user_items, "item").where("own_item != item")
    if not wide_user_items.rows:
        return _cooccurrence_scores(all_user_items, pairs, top_n)
    bundles = _assign_bundles(wide_user_items)
    user_bundles = stage(
        lookup_join(wide_user_items.frame, bundles, "item")
        .selectExpr("user_id", "bundle")
        .distinct()
    )
    bundle_pairs = stage(_count_cooccurrences(user_bundles, "bundle"))
    return union_all(
        _cooccurrence_scores(
            all_user_items, _add_wide_user_counts(pairs, bundles, bundle_pairs), top_n
        ),
        _bundle_scores(all_user_items, bundles, bundle_pairs, top_n),
    )


def recommend_interests(
    interests: DataFrame, top_n: int = 5, wide_above: int = WIDE_USER_THRESHOLD
) -> DataFrame:
    """Recommend the ``top_n`` new interests for each user, given distinct ``user_id``, ``label``, ``name`` rows.

    If the model yields too few candidates, the list is backfilled with the most popular interests. Those are always
    within ``top_n`` positions after the start of the popularity ranking or after an item the user already has.
    """
    interests = keep(interests.selectExpr("user_id", "label", "name"))
    items = stage(_rank_by_popularity(interests))
    user_items = keep(
        lookup_join(interests, items, ["label", "name"]).selectExpr(
            "user_id", "item", "holders"
        )
    )
    popular_items_sql = f"explode(array_union(sequence(1L, {top_n}), sequence(item + 1, item + {top_n}))) AS item"
    candidates = union_all(
        _score_candidates(user_items, top_n, wide_above),
        user_items.selectExpr("user_id", popular_items_sql, "0D AS score").where(
            f"item <= {items.rows}"
        ),
        user_items.selectExpr("user_id", "item", "true AS is_held"),
    )
    scores = candidates.groupBy("user_id", "item").agg(
        F.expr("max(score) AS score"), F.expr("count(is_held) AS held")
    )
    top_items = top_n_per_group(
        scores.where("held = 0"), ["-score", "item"], top_n, per=["user_id"]
    )
    return lookup_join(top_items, items, "item").selectExpr(
        "user_id", "rank", "label", "name"
    )
