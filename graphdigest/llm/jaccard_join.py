"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Deduplicate identical texts, compute their band hashes, and shuffle on the hashes to find shared buckets.
2. Pack the texts in shared buckets into blocks of bounded size, co-locating similar texts.
3. Pair blocks that share a bucket into a tile containing only the candidate texts. One task verifies them against
   their full n-gram sets and returns each text's link count and local component leader.
4. Compute the connected components of the text-to-leader edges to get the duplicate classes.

Each text belongs to one block, so each pair belongs to one tile and is counted once. Buckets are not capped, and pairs
are never materialized as rows: a large group of near duplicates becomes many tiles of bounded size. When only the
classes are needed, such a group is first connected block by block, and tiles within a known component are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.batches import make_arrow_udf
from graphdigest.llm.columns import (
    hash_elements,
    let,
    or_empty,
    pack_row,
    unpack_row,
    words,
)
from graphdigest.llm.minhash import (
    Banding,
    band_hashes,
    find_component_leaders,
    jaccard_similarity_matrix,
)
from graphdigest.llm.ranges import range_count
from graphdigest.operators.components import with_component_ids
from graphdigest.runtime.joins import broadcast_if_small, many_to_many_join, lookup_join
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, keep, stage, stage_parts

# Approximate maximum number of block ids collected into one row.
BLOCKS_PER_LIST = 256

# Don't split blocks below this many texts just for parallelism; the extra shuffle would outweigh the gain.
MIN_BLOCK_TEXTS = 128

# Number of pivot texts replicated to each block of a dense group to connect it to the other blocks.
PIVOTS_PER_BLOCK = 8


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, using at most ``max_hashes`` MinHash values.
    Recall is higher for more similar pairs. A block holds up to about ``block_texts`` texts or ``block_bytes`` bytes.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block_texts: int = 2048
    block_bytes: int = 4 << 20

    @property
    def banding(self) -> Banding:
        """The number of bands and rows per band that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _text_digest() -> Column:
    return F.unhex(F.sha2(or_empty(), 256))


def _word_hashes(text: Column, ngram: int) -> Column:
    """Hash the words of a text, padded so that a short text is a single n-gram."""
    padding = F.lit(0).cast("long")
    return let(
        hash_elements(words(text)),
        lambda hashes: F.concat(
            hashes, F.array_repeat(padding, ngram - F.size(hashes))
        ),
    )


def _flag_candidate_rows(docs: DataFrame, candidates: StagedFrame) -> DataFrame:
    """Return each ``row``, its ``digest`` and a ``may_be_wanted`` Bloom filter flag. Only matches need a shuffle."""
    return add_bloom_filter_flag(
        pack_row(docs, digest=_text_digest(), doc_id=F.col("doc_id")),
        candidates,
        "digest",
    )


def _deduplicate_by_digest(flagged: DataFrame) -> DataFrame:
    """Return the flagged ``row`` with the lowest id per ``digest``. Most duplicates are dropped before the shuffle."""
    row_number = F.expr(
        "row_number() OVER (PARTITION BY digest ORDER BY doc_id NULLS LAST)"
    )
    return (
        flagged.where("may_be_wanted")
        .withColumn("place", row_number)
        .where("place = 1")
        .select("digest", "row")
    )


def _distinct_texts(docs: DataFrame, settings: JoinSettings) -> StagedFrame:
    """Return each text's ``digest``, ``node_id``, minimum ``doc_id``, ``copies``, ``n_bytes`` and ``buckets``."""
    band_hash_udf = make_arrow_udf(
        docs.sparkSession,
        partial(band_hashes, settings.banding, settings.ngram),
        "array<long>",
    )
    hashed = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        F.octet_length(or_empty()).alias("n_bytes"),
        band_hash_udf(_word_hashes(F.col("text"), settings.ngram)).alias("buckets"),
    )
    agg_exprs = [
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
        "first(n_bytes) AS n_bytes",
        "first(buckets) AS buckets",
    ]
    texts = hashed.groupBy("digest").agg(*map(F.expr, agg_exprs))
    return stage(texts.withColumn("node_id", F.monotonically_increasing_id()))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per ``node_id`` and shared ``bucket``, with the bucket's minimum node id as ``home``."""
    entries = texts.selectExpr("node_id", "n_bytes", "explode(buckets) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        F.min("node_id").alias("home"), F.count("*").alias("members")
    )
    members = keep(
        lookup_join(
            entries, stage(buckets.where("members > 1").drop("members")), "bucket"
        )
    )
    return members.selectExpr("*", "boolean(NULL) AS is_joined")


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> list[StagedFrame]:
    """Partition texts by minimum ``home``. Return ``node_id`` and ``block`` for all texts, and for dense groups only.

    Each tile gets about one task's share of all pairs, unless its blocks would then exceed their size limits.
    """
    min_load = settings.block_bytes / settings.block_texts
    node_groups = members.groupBy("node_id").agg(
        F.min("home").alias("home"),
        F.greatest(F.max("n_bytes"), F.lit(min_load)).alias("load"),
    )
    group_sizes = node_groups.groupBy("home").agg(
        F.count("*").alias("texts"), F.sum("load").alias("bytes")
    )
    large_groups = stage(
        group_sizes.where(
            f"texts > {MIN_BLOCK_TEXTS} OR bytes > {settings.block_bytes}"
        )
    )
    n_pairs = large_groups.frame.agg(F.expr("sum(pow(texts, 2))")).first()[0] or 0
    texts_per_block = max(
        MIN_BLOCK_TEXTS, math.isqrt(int(n_pairs) // range_count(members.sparkSession))
    )
    n_blocks = (
        f"ceil(greatest(bytes / {settings.block_bytes}, texts / {texts_per_block}, 1))"
    )
    block = f"xxhash64(home, pmod(hash(node_id), {n_blocks})) AS block"
    assignments = lookup_join(node_groups, large_groups, "home", "left").selectExpr(
        "node_id", block, "texts"
    )
    parts = stage_parts(assignments, ALL_ROWS, f"texts > {settings.block_texts}")
    return [part.select("node_id", "block") for part in parts]


def _build_block_routes(members: DataFrame, blocks: StagedFrame) -> DataFrame:
    """Return each ``node_id`` and its ``block`` with every ``other_block`` that contains a candidate match.

    Most of a text's buckets map to the same blocks, so block ids are shuffled as short arrays and deduplicated before
    being exploded. Texts marked ``is_joined`` use ``~bucket`` as the join key, which matches only unmarked texts.
    """
    assigned = stage(
        lookup_join(members.select("node_id", "bucket", "is_joined"), blocks, "node_id")
    )
    join_keys = (
        "explode(IF(NOT is_joined, array(bucket, ~bucket), array(bucket))) AS bucket"
    )
    bucket_blocks = keep(assigned.frame.selectExpr(join_keys, "block").distinct())
    max_blocks = (
        bucket_blocks.groupBy("bucket").count().agg(F.max("count")).first()[0] or 1
    )
    list_no = F.pmod("block", F.lit(math.ceil(max_blocks / BLOCKS_PER_LIST))).alias(
        "list_no"
    )
    block_lists = bucket_blocks.groupBy("bucket", list_no).agg(
        F.collect_list("block").alias("others")
    )
    return (
        many_to_many_join(
            assigned.select(
                "node_id", "block", "IF(is_joined, ~bucket, bucket) AS bucket"
            ),
            block_lists,
            "bucket",
        )
        .groupBy("node_id", "block", "list_no")
        .agg(F.expr("array_distinct(flatten(collect_list(others))) AS others"))
        .selectExpr("node_id", "block", "explode(others) AS other_block")
    )


def _verify_tile(settings: JoinSettings, tile: pa.Table) -> pa.Table:
    """Return a tile's linked texts, each with its count of matching documents (``links``) and local ``leader``."""
    tile = tile.sort_by([("block", "ascending"), ("node_id", "ascending")])
    node_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node_id", "copies", "block")
    )
    left = slice(0, np.count_nonzero(block_ids == block_ids[0]))
    right = left if left.stop == len(tile) else slice(left.stop, len(tile))
    is_similar = (
        jaccard_similarity_matrix(
            tile["words"].combine_chunks(), settings.ngram, left, right
        )
        >= settings.threshold
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right], adjacency[right, left] = is_similar, is_similar.T
    np.fill_diagonal(adjacency, False)
    link_counts = np.array([copies[neighbors].sum() for neighbors in adjacency])
    return pa.table(
        {
            "node_id": node_ids,
            "links": link_counts,
            "leader": node_ids[find_component_leaders(adjacency)],
        }
    ).filter(link_counts > 0)


def _verify_candidates(
    docs: DataFrame, texts: StagedFrame, routes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Shuffle texts into tiles according to ``routes`` and return the ``_verify_tile`` results for each tile."""
    candidates = stage(
        lookup_join(routes, texts.select("node_id", "digest", "copies"), "node_id")
    )
    tile_key = [
        F.least("block", "other_block").alias("low"),
        F.greatest("block", "other_block").alias("high"),
    ]

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(settings, tile)

    return keep(
        _deduplicate_by_digest(
            _flag_candidate_rows(docs.select("doc_id", "text"), candidates)
        )
        .join(broadcast_if_small(candidates), "digest")
        .select(
            *tile_key,
            "block",
            "node_id",
            "copies",
            _word_hashes(F.col("row.text"), settings.ngram).alias("words"),
        )
        .groupBy("low", "high")
        .applyInArrow(verify, "node_id long, links long, leader long")
    )


def _leader_edges(verified: DataFrame) -> DataFrame:
    return verified.where("node_id != leader").selectExpr(
        "node_id AS src_id", "leader AS dst_id"
    )


def _build_dense_block_routes(
    members: DataFrame, dense_blocks: StagedFrame
) -> DataFrame:
    """Route each dense block to its own tile, adding its most frequent ``home`` texts as pivots."""
    pivot_counts = (
        lookup_join(members, dense_blocks, "node_id").groupBy("block", "home").count()
    )
    ranked = pivot_counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY block ORDER BY count DESC, home) AS place"
    )
    pivots = ranked.where(f"place <= {PIVOTS_PER_BLOCK}").selectExpr(
        "home AS node_id", "block"
    )
    return (
        dense_blocks.frame.union(pivots)
        .distinct()
        .selectExpr("*", "block AS other_block")
    )


def _unresolved_buckets(
    members: DataFrame, verified: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Drop buckets fully contained in one large connected component, and give each such component its own ``home``.

    In the remaining buckets, ``is_joined`` marks the texts in the bucket's largest component. It is null if the bucket
    has no large component.
    """
    components = with_component_ids(
        verified.select("node_id").distinct(), _leader_edges(verified)
    )
    large_components = components.where(f"2 * component_size > {settings.block_texts}")
    labeled = lookup_join(members, large_components, "node_id", "left")
    buckets = labeled.groupBy("bucket").agg(
        F.expr("max_by(component_id, (component_size, component_id)) AS largest"),
        F.expr(
            "count(component_id) < count(*) OR min(component_id) < max(component_id) AS is_open"
        ),
    )
    return keep(
        lookup_join(labeled, stage(buckets.where("is_open")), "bucket").selectExpr(
            "node_id",
            "n_bytes",
            "bucket",
            "coalesce(~component_id, home) AS home",
            "IF(largest IS NULL, NULL, component_id <=> largest) AS is_joined",
        )
    )


def _find_links(
    docs: DataFrame, texts: StagedFrame, settings: JoinSettings, counts_links: bool
) -> DataFrame:
    """Verify all candidates if ``counts_links`` is true; otherwise verify only enough to produce the same classes."""
    members = _shared_buckets(texts.frame)
    blocks, dense_blocks = _assign_blocks(members, settings)
    if counts_links or not dense_blocks.rows:
        return _verify_candidates(
            docs, texts, _build_block_routes(members, blocks), settings
        )
    dense_links = _verify_candidates(
        docs, texts, _build_dense_block_routes(members, dense_blocks), settings
    )
    members = _unresolved_buckets(members, dense_links, settings)
    blocks, _ = _assign_blocks(members, settings)
    return dense_links.union(
        _verify_candidates(docs, texts, _build_block_routes(members, blocks), settings)
    )


def _find_duplicate_classes(
    docs: DataFrame, settings: JoinSettings, counts_links: bool = True
) -> StagedFrame:
    """Return the class of each ``digest`` with an exact or near duplicate. ``is_first`` marks one text per class."""
    texts = _distinct_texts(docs, settings)
    verified = _find_links(docs, texts, settings, counts_links)
    degrees = stage(verified.groupBy("node_id").agg(F.sum("links").alias("links")))
    nodes = (
        lookup_join(texts.frame, degrees, "node_id", "left")
        .selectExpr(
            "node_id",
            "digest",
            "doc_id",
            "copies",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    members = with_component_ids(nodes, _leader_edges(verified)).frame
    classes = members.groupBy("component_id").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, digest)) AS head"),
        F.sum("copies").alias("class_size"),
    )
    output_cols = [
        "digest",
        "head.doc_id AS class_id",
        "class_size",
        "n_links",
        "digest = head.digest AS is_first",
    ]
    return stage(lookup_join(members, classes, "component_id").selectExpr(*output_cols))


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    ``n_links`` is the number of other rows a row is linked to, including exact duplicates. A class is a connected
    component, identified by its minimum id. Words are not normalized. A text with too few words is a single n-gram,
    so it only matches texts with identical words; null, empty and blank texts therefore form one class.
    """
    digests = docs.select("doc_id", _text_digest().alias("digest"))
    return lookup_join(
        digests, _find_duplicate_classes(docs, settings), "digest", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the lowest id in each ``jaccard_join`` class, preserving all columns.

    Duplicate rows are reduced to one, as are all texts without words. Empty input returns no rows.
    Links are not counted, so a large group of mutually similar texts takes linear time.
    """
    classes = _find_duplicate_classes(docs, settings, counts_links=False)
    flagged = _flag_candidate_rows(docs, classes)
    duplicate_digests = classes.where("NOT is_first").select("digest")
    representatives = _deduplicate_by_digest(flagged).join(
        broadcast_if_small(duplicate_digests), "digest", "anti"
    )
    return unpack_row(flagged.where("NOT may_be_wanted")).union(
        unpack_row(representatives)
    )
