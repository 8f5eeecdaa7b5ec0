"""Read and write Huffman-coded token ids, sorted by document id.

Parquet is only used as a container, so that Spark can commit the files on any file system. Folder layout:

- ``tokens/part=<n>``: one file per document id range, with a row per document: ``doc_id``; ``start``, the token count
  of all preceding documents; ``n_tokens``; ``payload``, the Huffman codes, most significant bit first; and
  ``checkpoints``, the bit offset of each block in the payload. Blocks can be decoded independently.
- ``code``: one row with ``code_lengths`` (one byte per token id) and ``block_tokens``. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.llm.batches import (
    unflatten_bytes,
    make_arrow_udf,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from graphdigest.llm.columns import valid_text
from graphdigest.llm.huffman import HuffmanCode, blocks, code_lengths
from graphdigest.llm.ranges import (
    id_range,
    compute_range_bounds,
    range_count,
    compute_range_offsets,
    sum_before,
)
from graphdigest.llm.tokenizing import DocumentTokenizer
from graphdigest.runtime.staging import create_local_dataframe, scratch_folder

MAX_CODE_BITS = 20
BLOCK_TOKENS = 256

# Larger slices contain more repeated words and amortise each pass over the tokenizer's cache.
_TEXT_SLICE_BYTES = 6 << 20


def _count_ids(
    id_type: np.dtype, id_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        for ids in slice_by_bytes(batch["ids"]):
            counts += np.bincount(
                flatten_bytes(ids)[0].view(id_type), minlength=id_count
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _global_counts(tokenized_df: DataFrame, tokenizer: DocumentTokenizer) -> np.ndarray:
    count_ids = partial(_count_ids, tokenizer.id_type, tokenizer.id_count)
    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_ids, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(tokenizer.id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode(
    code: HuffmanCode, block_tokens: int, id_type: np.dtype, documents: pa.Array
) -> pa.Array:
    data, offsets = flatten_bytes(documents)
    token_offsets = offsets // id_type.itemsize
    payload, byte_offsets, bit_offsets = code.encode(data.view(id_type), token_offsets)
    doc_indices, block_starts, block_offsets = blocks(token_offsets, block_tokens)
    checkpoints = pa.ListArray.from_arrays(
        block_offsets, bit_offsets[block_starts] - 8 * byte_offsets[doc_indices]
    )
    return pa.StructArray.from_arrays(
        [unflatten_bytes(payload, byte_offsets), checkpoints],
        ["payload", "checkpoints"],
    )


def _decode(code: HuffmanCode, block_tokens: int, documents: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(documents.field("payload"))
    token_offsets = lengths_to_offsets(documents.field("n_tokens").to_numpy())
    doc_indices, block_starts, _ = blocks(token_offsets, block_tokens)
    block_bit_offsets = (
        documents.field("checkpoints").flatten().to_numpy()
        + 8 * byte_offsets[doc_indices]
    )
    ids = code.decode(
        data, block_bit_offsets, np.diff(block_starts, append=token_offsets[-1])
    )
    return unflatten_bytes(ids, token_offsets * ids.itemsize)


def write_token_files(
    docs_df: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise all documents and write the token ids to a new ``folder``, Huffman-coded by corpus-wide frequency.

    A null or empty text contains only the end token. Null document ids sort first, and duplicate ids are ordered by
    payload. Tokens are shuffled only once, in encoded form, with one task per document id range.
    """
    if block_tokens < 1:
        raise ValueError("A block must hold at least one token.")
    spark = docs_df.sparkSession
    tokenize_udf = make_arrow_udf(spark, tokenizer.pack, "binary", _TEXT_SLICE_BYTES)
    partition_col = F.format_string(
        "%06d", id_range(F.col("doc_id"), compute_range_bounds(docs_df))
    )
    tokenized_df = docs_df.select(
        F.col("doc_id").cast("long"),
        partition_col.alias("part"),
        tokenize_udf(valid_text()).alias("ids"),
    )
    tokenized_df = tokenized_df.withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {tokenizer.id_type.itemsize}")
    )
    with scratch_folder(spark) as scratch:
        tokenized_df.write.parquet(scratch / "ids", compression="zstd")
        tokenized_df = spark.read.schema(tokenized_df.schema).parquet(scratch / "ids")
        code = HuffmanCode(
            code_lengths(_global_counts(tokenized_df, tokenizer), max_code_bits)
        )
        encode_udf = make_arrow_udf(
            spark,
            partial(_encode, code, block_tokens, tokenizer.id_type),
            "payload binary, checkpoints array<long>",
        )
        start_offset = F.col("part_start") + sum_before(
            "n_tokens", ["doc_id", "payload", "n_tokens"], ["part", "task"]
        )
        (
            tokenized_df.withColumn("coded", encode_udf(F.col("ids")))
            .select("part", "doc_id", "n_tokens", "coded.*")
            .join(compute_range_offsets(tokenized_df, "n_tokens"), "part")
            .withColumn("task", F.col("part").cast("int"))
            .repartitionById(range_count(spark), F.col("task"))
            .withColumn("start", start_offset)
            .sortWithinPartitions("part", "task", "doc_id", "payload", "n_tokens")
            .select("part", "doc_id", "start", "n_tokens", "checkpoints", "payload")
            .write.partitionBy("part")
            .parquet(f"{folder}/tokens", compression="none")
        )
    header_df = create_local_dataframe(
        spark,
        [(code.lengths.tobytes(), block_tokens)],
        "code_lengths binary, block_tokens int",
    )
    header_df.write.parquet(f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` (packed little-endian uint32 values)."""
    lengths, block_tokens = spark.read.parquet(f"{folder}/code").first()
    code = HuffmanCode(np.frombuffer(lengths, np.uint8))
    decode_udf = make_arrow_udf(spark, partial(_decode, code, block_tokens), "binary")
    schema = "doc_id long, start long, n_tokens long, checkpoints array<long>, payload binary"
    ids = decode_udf(F.struct("n_tokens", "checkpoints", "payload")).alias("ids")
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/tokens")
        .select("doc_id", "start", "n_tokens", ids)
    )
