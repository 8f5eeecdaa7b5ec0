"""Document fingerprints from spot signatures, in built-in functions only.

Common words mark running prose and are rare in menus and tables. A spot signature is such an anchor with the
chain of content words that follows it, and a document's fingerprint is the set of its signatures. See Theobald,
Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections" (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.columns import let, or_empty, pack_row, extract_terms, unpack_row
from graphdigest.operators.components import with_component_ids
from graphdigest.runtime.joins import many_to_many_join, lookup_join
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, keep, stage

# The commonest function words of English, French, German and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from had has have in is it of on that the this to was were will with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

# Rounding must never prune a pair that is exactly at the threshold.
_TOLERANCE = 1e-9

# Sets meet in the index by a signature and a length partition.
_BUCKET_COLUMNS = ["spot", "part"]


@dataclass(frozen=True)
class SpotSignatureSettings:
    """Which words are anchors, how many content words form a chain, and how far apart those are.

    A stretch without an anchor is a body of its own, not a menu or a gap in prose, if it has more than
    ``long_stretch`` words or makes up a third of its text.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    long_stretch: int = 24

    def __post_init__(self) -> None:
        if not self.anchors or min(self.chain_length, self.distance) < 1:
            raise ValueError(
                "Signatures need an anchor, and a chain length and distance of at least 1."
            )

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted set of a text's signatures, as 64-bit hashes; empty for a null or empty text.

        Letter case and punctuation are ignored. The end of the text may cut a chain short, but not to nothing.
        In a long stretch without an anchor, such as a list, each word is an anchor instead, and so it is in a text
        without any chain. A text without any word is its own signature.
        """
        anchors = sorted(self.anchors)

        def chain(anchor: Column, followers: Column, first: Column) -> Column:
            steps = range(
                self.distance - 1, self.chain_length * self.distance, self.distance
            )
            return F.xxhash64(
                anchor, *(F.get(followers, first + step) for step in steps)
            )

        def chains(words: Column, places: Column, content: Column) -> Column:
            # Of the words before the n-th anchor, all but n are content words.
            def after(place: Column, n: Column) -> Column:
                has_chain = place - n + self.distance <= F.size(content)
                return F.when(has_chain, chain(words[place], content, place - n))

            return F.array_compact(F.transform(places, after))

        def every_word(words: Column) -> Column:
            return F.transform(words, lambda word, at: chain(word, words, at + 1))

        def in_long_stretches(words: Column, places: Column) -> Column:
            def before(end: Column, n: Column) -> Column:
                start = F.coalesce(F.get(places, n - 1) + 1, F.lit(0))
                length = end - start
                is_long = (length > self.long_stretch) | (3 * length >= F.size(words))
                return F.when(is_long, F.slice(words, start + 1, length))

            stretches = F.array_compact(
                F.transform(F.array_append(places, F.size(words)), before)
            )
            return F.flatten(F.transform(stretches, every_word))

        def found(words: Column, places: Column) -> Column:
            anchored = let(
                F.filter(words, lambda word: ~word.isin(anchors)),
                lambda rest: chains(words, places, rest),
            )
            return let(
                anchored,
                lambda some: F.when(
                    F.size(some) > 0, F.concat(some, in_long_stretches(words, places))
                )
                .when(F.size(words) > 0, every_word(words))
                .when(or_empty(text) != "", F.array(F.xxhash64(text)))
                .otherwise(some),
            )

        def spots(words: Column) -> Column:
            places = F.array_compact(
                F.transform(words, lambda word, at: F.when(word.isin(anchors), at))
            )
            return let(places, lambda bound: found(words, bound))

        return F.sort_array(F.array_distinct(let(extract_terms(text), spots)))


def fingerprint(signatures: Column) -> Column:
    """Return 32 hexadecimal digits that name a set of signatures."""
    return F.md5(signatures.cast("string"))


def likeness(one: Column, other: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets of signatures, or null if it is below ``at_least``.

    Two empty sets are alike. Sets whose lengths alone rule out ``at_least`` are not intersected.
    """
    shorter = F.least(F.size(one), F.size(other))
    longer = F.greatest(F.size(one), F.size(other))

    def jaccard(shared: Column) -> Column:
        share = shared / (shorter + longer - shared)
        return F.when(share >= at_least, share)

    compared = let(F.size(F.array_intersect(one, other)), jaccard)
    return F.when(longer == 0, 1.0).when(shorter / longer >= at_least, compared)


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition of a set's length. Sets that are ``threshold`` alike lie in the same or adjacent ones."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return F.floor(
        F.log(F.greatest(length, F.lit(1))) / (_TOLERANCE - math.log(threshold))
    )


def with_fingerprints(
    docs: DataFrame, spots: SpotSignatureSettings = SpotSignatureSettings()
) -> DataFrame:
    """Add the ``signatures`` of each text and their ``fingerprint``. Nothing is shuffled.

    Null and empty texts share the fingerprint of no signatures.
    Repeated rows each get their own result, and a given column of the same name is replaced.
    """
    signed = docs.withColumn("signatures", spots.signatures("text"))
    return signed.withColumn("fingerprint", fingerprint(F.col("signatures")))


def compare_fingerprints(
    fingerprinted: DataFrame,
    name: str,
    threshold: float = 0.8,
    spots: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Compare each fingerprint with that of another text in its row, ``<name>_text``.

    Add ``<name>_fingerprint``, the likeness ``near_<name>``, and ``matches_<name>``: whether the two are in the same
    or adjacent length partitions and at least ``threshold`` alike, so that ``similar_fingerprints`` would pair them.
    """
    own = F.col("signatures")

    def compared(other: Column) -> Column:
        gap = F.abs(
            length_partition(F.size(own), threshold)
            - length_partition(F.size(other), threshold)
        )
        matches = (gap <= 1) & likeness(own, other, threshold).isNotNull()
        return F.struct(fingerprint(other), likeness(own, other), matches)

    names = (f"{name}_fingerprint", f"near_{name}", f"matches_{name}")
    rows = pack_row(
        fingerprinted, found=let(spots.signatures(f"{name}_text"), compared)
    )
    return unpack_row(rows.select("row", "found.*").toDF("row", *names), *names)


def _stage_with_node_ids(fingerprinted: DataFrame, *carried: str) -> StagedFrame:
    """Stage the signatures once, each row with a short ``node_id`` to shuffle in their place."""
    rows = fingerprinted.select(*carried, "fingerprint", "signatures")
    return stage(rows.withColumn("node_id", F.monotonically_increasing_id()))


def _distinct_sets(rows: StagedFrame) -> StagedFrame:
    """Return one row per ``fingerprint``. Only those that may have a copy are shuffled."""
    copied = stage(rows.frame.groupBy("fingerprint").count().where("count > 1"))
    marked = add_bloom_filter_flag(rows.frame, copied, "fingerprint")
    firsts = keep(marked.where("may_be_wanted").dropDuplicates(["fingerprint"]))
    return replace(
        rows,
        frame=marked.where("NOT may_be_wanted")
        .unionByName(firsts)
        .drop("may_be_wanted"),
    )


def _filter_indexed_sets(sets: StagedFrame, index: StagedFrame) -> StagedFrame:
    """Keep the sets that have an entry in the index, and few others. No other can be in a pair."""
    return stage(
        add_bloom_filter_flag(
            sets.frame, stage(index.frame.select("node_id").distinct()), "node_id"
        ).where("may_be_wanted")
    )


def _build_prefix_index(sets: StagedFrame, threshold: float) -> StagedFrame:
    """List each set under its rarest signatures: so many that any set alike enough must have one of them too."""
    postings = sets.frame.selectExpr(
        "node_id", "size(signatures) AS length", "explode(signatures) AS spot"
    )
    shared = stage(
        postings.groupBy("spot").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    # Signatures that no other set has come first in the order of rarity, and need no entry.
    rest = "row_number() OVER (PARTITION BY node_id ORDER BY holders DESC, spot DESC)"
    hopeful = (
        add_bloom_filter_flag(postings, shared, "spot")
        .where("may_be_wanted")
        .drop("may_be_wanted")
    )
    ranked = lookup_join(hopeful, shared, "spot").withColumn("rest", F.expr(rest))
    entries = ranked.where(
        F.col("rest") >= F.col("length") * threshold - _TOLERANCE
    ).drop("holders")
    return stage(
        entries.withColumn("part", length_partition(F.col("length"), threshold))
    )


def _build_probes(index: StagedFrame, threshold: float) -> DataFrame:
    """Return the entries by which a set finds those at least as long, in its own length partition and the next.

    It must share more with those than with shorter ones, so fewer of its entries are needed.
    """
    entries = index.frame.where(
        F.col("rest")
        >= F.col("length") * (2 * threshold / (1 + threshold)) - _TOLERANCE
    )
    return entries.withColumn("part", F.explode(F.array("part", F.col("part") + 1)))


def _find_candidate_pairs(
    probes: DataFrame, index: StagedFrame, on: list[str], threshold: float
) -> DataFrame:
    """Pair the sets whose entries agree ``on`` some columns, if enough signatures remain after that entry."""
    others = index.select(
        *on, "node_id AS dst_id", "length AS other_length", "rest AS other_rest"
    )
    needed = f"(length + other_length) * {threshold / (1 + threshold)}D - {_TOLERANCE}"
    return (
        many_to_many_join(probes, others, on)
        .where("length < other_length OR length = other_length AND node_id < dst_id")
        .where(f"least(rest, other_rest) >= {needed}")
        .selectExpr("node_id AS src_id", "dst_id")
    )


def _verify_candidates(
    candidates: DataFrame, sets: StagedFrame, threshold: float
) -> DataFrame:
    """Keep the distinct pairs that are alike enough, with both fingerprints and their ``likeness``."""
    pairs = candidates.distinct()
    for end in ("src", "dst"):
        ends = sets.select(
            f"node_id AS {end}_id",
            f"fingerprint AS {end}_name",
            f"signatures AS {end}_set",
        )
        pairs = lookup_join(pairs, ends, f"{end}_id")
    alike = F.array_compact(
        F.array(likeness(F.col("src_set"), F.col("dst_set"), threshold))
    )
    return pairs.select(
        "src_id", "dst_id", "src_name", "dst_name", F.explode(alike).alias("likeness")
    )


def similar_fingerprints(fingerprinted: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return every pair of different fingerprints at least ``threshold`` alike, exactly.

    The columns are ``fingerprint``, the greater ``other_fingerprint`` and ``likeness``. Documents with one
    fingerprint are one class and are not paired. A set meets only those in its own and the next length partition
    that share one of its rarest signatures. Where groups of near copies can be large, use ``fingerprint_classes``.
    """
    sets = _distinct_sets(_stage_with_node_ids(fingerprinted))
    index = _build_prefix_index(sets, threshold)
    candidates = _find_candidate_pairs(
        _build_probes(index, threshold), index, _BUCKET_COLUMNS, threshold
    )
    return _verify_candidates(
        candidates, _filter_indexed_sets(sets, index), threshold
    ).selectExpr(
        "least(src_name, dst_name) AS fingerprint",
        "greatest(src_name, dst_name) AS other_fingerprint",
        "likeness",
    )


def _pivot_pairs(index: StagedFrame) -> DataFrame:
    """Pair each set with one other per entry: that with the fewest rarer signatures, which is likely the original."""
    pivots = index.frame.groupBy("spot").agg(
        F.expr("min_by(node_id, struct(length - rest, node_id)) AS dst_id"),
        F.count("*").alias("entries"),
    )
    paired = lookup_join(
        index.frame, stage(pivots.where("entries > 1").drop("entries")), "spot"
    )
    return paired.selectExpr("node_id AS src_id", "dst_id").where("src_id != dst_id")


def _spanning_links(sets: StagedFrame, threshold: float) -> DataFrame:
    """Return enough links between alike sets to connect the same classes as all of them would."""
    index = _build_prefix_index(sets, threshold)
    listed = _filter_indexed_sets(sets, index)
    first = keep(
        _verify_candidates(_pivot_pairs(index), listed, threshold).select(
            "src_id", "dst_id"
        )
    )
    groups = with_component_ids(sets.frame.select("node_id"), first).select(
        "node_id", "component_id"
    )
    grouped = stage(lookup_join(index.frame, groups, "node_id"))

    present = stage(grouped.frame.select(*_BUCKET_COLUMNS, "component_id").distinct())
    probes = _build_probes(grouped, threshold).withColumnRenamed("component_id", "own")
    abroad = many_to_many_join(probes, present, _BUCKET_COLUMNS).where(
        "own != component_id"
    )
    across = _verify_candidates(
        _find_candidate_pairs(
            abroad, grouped, [*_BUCKET_COLUMNS, "component_id"], threshold
        ),
        listed,
        threshold,
    )
    return keep(first.union(across.select("src_id", "dst_id")))


def fingerprint_classes(fingerprinted: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return for every row its ``doc_id``, ``fingerprint``, ``class_id`` and ``class_size``.

    A class is exactly what the pairs of ``similar_fingerprints`` connect, and is named by its least id. But those
    pairs are not listed. Each set is first compared with one pivot per rare signature, which joins up a group of
    near copies in linear work. The pruned search then pairs only sets that are still in different groups.

    Null and empty texts are one class, and repeated rows each count. Other columns are not returned.
    """
    rows = _stage_with_node_ids(fingerprinted, "doc_id")
    sets = _distinct_sets(rows)
    components = with_component_ids(
        sets.frame.select("node_id", "fingerprint"), _spanning_links(sets, threshold)
    )
    named = rows.frame.select("doc_id", "fingerprint")
    members = keep(
        lookup_join(
            named, components.select("fingerprint", "component_id"), "fingerprint"
        )
    )
    classes = members.groupBy("component_id").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup_join(members, stage(classes), "component_id").select(
        "doc_id", "fingerprint", "class_id", "class_size"
    )
