"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose hashes start with its prefix. Only buckets over the size limit are split, on the
next bit, so all other shards keep their names and contents as the corpus grows. A directory maps the leading bits
of a hash to its bucket. See Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing" (1979).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.columns import or_empty, pack_row, unpack_row
from graphdigest.runtime.joins import broadcast_if_small, lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, stage, stage_parts

HASH_BITS = 62
MAX_PAGE_BITS = 30
SHARD_BYTES = 64 << 20

# Number of split levels resolved in one aggregation pass.
BITS_PER_PASS = 10

# Maximum number of directory bits beyond those needed to index the buckets.
SPARE_DIRECTORY_BITS = 1


def text_bytes() -> Column:
    """Return the size of a document's text in UTF-8 bytes."""
    return F.octet_length(or_empty()).cast("long")


def _shard_hash() -> Column:
    doc_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return F.shiftrightunsigned(doc_hash, 64 - HASH_BITS)


def _page_sql(column: str, shift_bits: int) -> str:
    return f"int(shiftright({column}, {shift_bits})) AS page"


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> list[StagedFrame]:
    """Split buckets from ``min_depth`` as needed. Return the final buckets and those still to split at ``max_depth``."""
    agg_exprs = [
        "sum(n_bytes) AS n_bytes",
        "sum(n_docs) AS n_docs",
        "min(low) AS low",
        "max(high) AS high",
    ]
    prefix_stats = entries.groupBy(F.shiftright("low", HASH_BITS - max_depth)).agg(
        *map(F.expr, agg_exprs)
    )
    buckets = (
        prefix_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", F.expr(f"shiftright(low, {HASH_BITS} - depth) AS prefix"))
        .agg(*map(F.expr, agg_exprs))
    )
    sibling_window = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    parent_splits = f"sum(n_bytes) {sibling_window} > {max_bytes} AND min(low) {sibling_window} < max(high) {sibling_window}"
    reachable_buckets = buckets.selectExpr(
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        f"n_bytes > {max_bytes} AND low < high AS splits",
        f"depth = {min_depth} OR {parent_splits} AS is_reached",
    ).where(f"is_reached AND (NOT splits OR depth = {max_depth})")
    return stage_parts(reachable_buckets.drop("is_reached"), "NOT splits", "splits")


def _build_buckets(docs: DataFrame, max_bytes: int) -> DataFrame:
    hashes = keep(
        docs.select(_shard_hash().alias("low"), text_bytes().alias("n_bytes"))
    )
    entries = hashes.selectExpr("*", "low AS high", "1L AS n_docs")
    bucket_frames = []
    pending_entries = entries
    for min_depth in range(0, HASH_BITS + 1, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS - 1, HASH_BITS)
        final, oversized = _split_buckets(
            pending_entries, min_depth, max_depth, max_bytes
        )
        bucket_frames.append(final.frame)
        if not oversized.rows:
            break
        prefixed_entries = entries.withColumn(
            "prefix", F.shiftright("low", HASH_BITS - max_depth)
        )
        pending_entries = lookup_join(
            prefixed_entries, oversized.select("prefix"), "prefix", "semi"
        )
    shard_name_expr = "concat('h', lpad(bin(prefix), depth, '0')) AS shard"
    return union_all(*bucket_frames).selectExpr(
        shard_name_expr,
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        f"n_bytes <= {max_bytes} AS fits",
    )


@dataclass(frozen=True)
class ShardDirectory:
    """Shard metadata for a corpus, and the directory slots that map the first ``depth`` bits of a hash to shards.

    ``shards`` has the columns ``shard``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``fits``. Slots are
    grouped into ``pages`` by their first ``page_bits`` bits, which all documents in a shard share.
    """

    shards: DataFrame
    depth: int
    page_bits: int
    pages: StagedFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column: ``h`` followed by the bucket's prefix bits, or null if the bucket was empty.

        A single shuffle gives each page its own partition, and the join reuses it if the directory is too large to
        broadcast. A page covers one minimum-depth shard, or the few shards split from a bucket of that depth.
        """
        n_partitions = 2 ** max(self.pages.rows - 1, 0).bit_length()
        page = F.col("page")
        rows = pack_row(docs, address=_shard_hash()).selectExpr(
            "*", _page_sql("address", HASH_BITS - self.page_bits)
        )
        pages = replace(
            self.pages, frame=self.pages.frame.repartitionById(n_partitions, page)
        )
        joined = rows.repartitionById(n_partitions, page).join(
            broadcast_if_small(pages), "page", "left"
        )
        slot_buckets = (
            f"try_element_at(slots, shiftright(address, {HASH_BITS - self.depth}))"
        )
        matching_buckets = f"filter({slot_buckets}, bucket -> shiftright(address, {HASH_BITS} - bucket.depth) = bucket.prefix)"
        return unpack_row(
            joined.selectExpr("row", f"get({matching_buckets}, 0).shard AS shard"),
            "shard",
        )


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Split documents by the hash of ``doc_id`` until the text in each shard fits in ``max_bytes``.

    Documents with a null id are hashed by text, and null text counts as 0 bytes. A single document or a group of rows
    with the same id cannot be split: if it exceeds the limit, it gets its own shard with ``fits`` set to false.
    Empty buckets are omitted.
    """
    if max_bytes < 1:
        raise ValueError("A shard must have room for at least one byte.")
    shards = _build_buckets(docs, max_bytes)
    n_shards, min_depth, max_depth = (
        n or 0 for n in shards.agg(F.count("*"), F.min("depth"), F.max("depth")).first()
    )
    # A shallow bucket spans several slots. Rare deep buckets share a slot to avoid doubling the directory.
    global_depth = min(
        max_depth, max(min_depth, n_shards.bit_length() + SPARE_DIRECTORY_BITS)
    )
    page_bits = min(min_depth, MAX_PAGE_BITS)
    first_slot = f"shiftright(shiftleft(prefix, {HASH_BITS} - depth), {HASH_BITS - global_depth})"
    slots_expr = f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({global_depth} - depth, 0)) - 1)) AS slot"
    pages = (
        shards.selectExpr(slots_expr, "struct(depth, prefix, shard) AS bucket")
        .groupBy("slot")
        .agg(F.collect_list("bucket").alias("buckets"))
        .groupBy(F.expr(_page_sql("slot", global_depth - page_bits)))
        .agg(F.expr("map_from_entries(collect_list(struct(slot, buckets))) AS slots"))
    )
    return ShardDirectory(shards, global_depth, page_bits, stage(pages))


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under ``folder/documents``, then the shard manifest to ``folder/shards``.

    Neither path may already exist. Both tables are read back and returned; see ``build_shard_directory`` for the
    sharding rules. All input columns are written, but an existing ``shard`` column is overwritten. Empty input
    produces two empty tables.
    """
    directory = build_shard_directory(docs, max_bytes)
    sharded_docs = directory.assign(docs)
    reader = docs.sparkSession.read
    sharded_docs.write.partitionBy("shard").parquet(f"{folder}/documents")
    directory.shards.write.parquet(f"{folder}/shards")
    return (
        reader.schema(sharded_docs.schema).parquet(f"{folder}/documents"),
        reader.schema(directory.shards.schema).parquet(f"{folder}/shards"),
    )
