"""Test that extendible hashing splits exactly the buckets that exceed the size limit."""

from collections import Counter

import xxhash

from graphdigest.llm import queries, sharding
from tests.llm.texts import EDGE_CASE_ROWS, documents, preserves_input_columns
from tests.support import collect_multiset, collect_tuples


def reference_prefix_split(sizes, max_bytes, prefix=""):
    if len(sizes) < 2 or sum(sizes.values()) <= max_bytes:
        return dict.fromkeys(sizes, f"h{prefix}")
    shard_by_doc = {}
    for bit in "01":
        child_sizes = {
            doc_id: size
            for doc_id, size in sizes.items()
            if hash_bits(doc_id)[len(prefix)] == bit
        }
        shard_by_doc |= reference_prefix_split(child_sizes, max_bytes, prefix + bit)
    return shard_by_doc


def hash_bits(doc_id):
    return f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"


def test_shards_match_recursive_prefix_split(spark):
    sizes = {doc_id: 2 * (doc_id * 7 % 45) for doc_id in range(400)} | {400: 500}
    docs = documents(spark, ["é" * (size // 2) for size in sizes.values()])
    directory = sharding.build_shard_directory(docs, 100)

    expected = reference_prefix_split(sizes, 100)
    assert max(map(len, expected.values())) - 1 > max(
        sharding.BITS_PER_PASS, directory.depth
    )
    assert (
        dict(collect_tuples(directory.assign(docs).select("doc_id", "shard")))
        == expected
    )
    assert collect_tuples(
        directory.shards.where("NOT fits OR n_bytes > 100").select("n_docs", "n_bytes")
    ) == [(1, 500)]


def test_edge_case_rows_round_trip_with_one_file_per_shard(odd_docs, tmp_path):
    stored_df, shards_df = sharding.write_shards(odd_docs, str(tmp_path), 1_000)
    assert collect_multiset(
        stored_df.select("doc_id", "text", "lang", "source")
    ) == Counter(EDGE_CASE_ROWS)
    assert preserves_input_columns(stored_df, "shard")

    rows = stored_df.collect()
    shards = shards_df.collect()
    assert len(list(tmp_path.glob("documents/*/*.parquet"))) == len(shards)
    for shard in shards:
        shard_rows = [row for row in rows if row.shard == shard.shard]
        assert (shard.n_docs, shard.n_bytes) == (
            len(shard_rows),
            sum(len((row.text or "").encode()) for row in shard_rows),
        )
        assert (
            shard.n_bytes <= 1_000
            if shard.fits
            else len({row.doc_id for row in shard_rows}) == 1
        )


def test_documents_are_shuffled_once_without_broadcast(odd_docs, capsys):
    sharding.build_shard_directory(odd_docs, 1_000).assign(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == len(
        ["documents", "directory"]
    )


def test_equal_depth_shards_get_separate_partitions(spark):
    docs = spark.range(8_000).selectExpr("id AS doc_id", "'text' AS text")
    assignments_df = (
        sharding.build_shard_directory(docs, 1_400)
        .assign(docs)
        .selectExpr("shard", "spark_partition_id()")
        .distinct()
    )
    shards, partition_ids = zip(*collect_tuples(assignments_df))
    assert len(shards) == len(set(shards)) == len(set(partition_ids)) == 32


def test_empty_input(no_docs, tmp_path):
    assert [df.collect() for df in sharding.write_shards(no_docs, str(tmp_path))] == [
        [],
        [],
    ]


def test_corpus_within_size_limit_has_one_shard(spark, sample_folder, sample_texts):
    total_bytes = sum(len(text.encode()) for text in sample_texts.values())
    assert collect_multiset(queries.hash_shards(spark, sample_folder)) == Counter(
        (doc_id, len(text.encode()), "h", 0, len(sample_texts), total_bytes, True)
        for doc_id, text in sample_texts.items()
    )
