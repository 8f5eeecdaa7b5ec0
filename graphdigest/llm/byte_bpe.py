"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is split into chunks that are pre-tokenised in parallel, each overlapping both neighbours. A scan that
starts mid-text quickly synchronises with a full-text scan, and the two agree from their first shared boundary
onwards. Each chunk therefore encodes only the pre-tokens that start in its own range. The ids of adjacent chunks
are concatenated if both agree on the boundary between them.
"""

from __future__ import annotations

import base64
import sys
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.batches import (
    BoundedCache,
    BroadcastableModel,
    make_arrow_udf,
    lengths_to_offsets,
)
from graphdigest.llm.columns import let, or_empty, pack_row, unpack_row, valid_text
from graphdigest.llm.ranges import range_count
from graphdigest.runtime.staging import keep

# Pre-tokenisation pattern of common byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 65_536
OVERLAP = 1_024

_ID_BYTES = 4


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _find_unsupported_alphanumerics() -> frozenset[str]:
    """Return the letters and digits that tiktoken treats as symbols because its Unicode tables predate them."""
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_chars = regex.findall(
        alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    matched = _build_encoding(
        alnum_pattern, {bytes([byte]): byte for byte in range(256)}
    ).encode_ordinary("".join(alnum_chars))
    return frozenset(alnum_chars).difference(bytes(matched).decode())


class ByteBpe(BroadcastableModel):
    """A byte-level BPE vocabulary and its split pattern. Token ids are merge ranks.

    The pattern's matches must cover the entire input, and it must not use lookbehind.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._pattern = regex.compile(pattern)
        self._recent = _find_unsupported_alphanumerics()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def ranks(self) -> dict[bytes, int]:
        """The token-to-id mapping. Only the much smaller id-indexed token array is sent to workers."""
        return {
            token: rank
            for rank, token in enumerate(self._tokens.to_pylist())
            if token is not None
        }

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        encode_piece = _build_encoding(r"(?s).+", self.ranks).encode_ordinary
        return BoundedCache(lambda piece: array("i", encode_piece(piece)).tobytes())

    def pre_tokens(self, text: str) -> list[str]:
        """Split a text into pre-tokens, which are encoded independently."""
        if text.isascii() or self._recent.isdisjoint(text):
            return self._pattern.findall(text)
        masked_text = "".join(
            "\ufffd" if char in self._recent else char for char in text
        )
        bounds = accumulate(map(len, self._pattern.findall(masked_text)), initial=0)
        return [text[start:end] for start, end in pairwise(bounds)]

    def _encode_pieces(self, rows: Iterable[list[str]]) -> pa.Array:
        ids = [b"".join(map(self._piece_ids.__getitem__, pieces)) for pieces in rows]
        offsets = lengths_to_offsets([len(row) // _ID_BYTES for row in ids])
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids without chunking."""
        return self._encode_pieces(map(self.pre_tokens, texts.to_pylist()))

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode the pre-tokens that start in each chunk's ``own`` text, using ``before`` and ``after`` as context.

        ``skipped`` is the offset of the first pre-token, and ``overhang`` is how far the last extends past ``own``.
        """
        skipped, overhang, owned_pieces = [], [], []
        for chunk in chunks.to_pylist():
            pieces = self.pre_tokens(chunk["before"] + chunk["own"] + chunk["after"])
            bounds = list(accumulate(map(len, pieces), initial=-len(chunk["before"])))
            start = bisect_left(bounds, 0)
            stop = bisect_left(bounds, len(chunk["own"]))
            skipped.append(bounds[start])
            overhang.append(bounds[stop] - len(chunk["own"]))
            owned_pieces.append(pieces[start:stop])
        columns = [
            pa.array(skipped, pa.int32()),
            pa.array(overhang, pa.int32()),
            self._encode_pieces(owned_pieces),
        ]
        return pa.StructArray.from_arrays(columns, ["skipped", "overhang", "ids"])

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids.flatten()), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def finish(self, decodes: bool, rows: pa.Array) -> pa.Array:
        """Encode ``text`` to ``ids``, preferring ``stitched`` ids if present, and decode them if ``decodes`` is set."""
        encoded = self.encode_texts(rows.field("text"))
        ids = pc.coalesce(rows.field("stitched").cast(encoded.type), encoded)
        decoded = self.decode_ids(ids) if decodes else pa.nulls(len(ids), pa.binary())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def _split_into_chunks(text: Column, chunk_chars: int, overlap: int) -> Column:
    def add_overlap(parts: Column) -> Column:
        def build_chunk(part: Column, index: Column) -> Column:
            before = F.right(or_empty(F.get(parts, index - 1)), F.lit(overlap))
            after = F.left(or_empty(F.get(parts, index + 1)), F.lit(overlap))
            return F.struct(
                before.alias("before"), part.alias("own"), after.alias("after")
            )

        return F.transform(parts, build_chunk)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0), add_overlap
    )


def _encode_chunked_texts(
    texts: DataFrame, vocabulary: ByteBpe, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the ``key`` and concatenated ids (``stitched``) of every text whose chunk boundaries all align."""
    spark = texts.sparkSession
    encode_udf = make_arrow_udf(
        spark, vocabulary.encode_chunks, "skipped int, overhang int, ids array<int>"
    )
    chunks = _split_into_chunks(valid_text("row.text"), chunk_chars, overlap)
    encoded_df = (
        texts.select("key", F.posexplode(chunks).alias("number", "chunk"))
        .repartition(range_count(spark), "key", "number")
        .select("key", "number", encode_udf(F.col("chunk")).alias("coded"))
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number, coded.skipped, coded.overhang, coded.ids))) AS chunks"
            )
        )
    )
    # A pre-token that ends near the edge of the overlap may have been truncated.
    boundaries_match = (
        "concat(array(0), chunks.overhang) = concat(chunks.skipped, array(0))"
    )
    aligned_df = encoded_df.where(
        f"{boundaries_match} AND array_max(chunks.overhang) <= {overlap // 2}"
    )
    return aligned_df.selectExpr("key", "flatten(chunks.ids) AS stitched")


def _encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_chars: int,
    overlap: int,
    order: Sequence[str],
    decodes: bool,
) -> DataFrame:
    """Return ``row``, ``ids`` and ``decoded``. A single UDF encodes and decodes, so a task needs one Python worker."""
    if not 8 <= overlap <= chunk_chars:
        raise ValueError(
            "The overlap must be at least 8 characters and at most one chunk."
        )
    is_long = F.length(or_empty()) > chunk_chars
    short_df = pack_row(docs.where(~is_long), stitched=F.lit(None).cast("array<int>"))

    # Materialise to keep the surrogate keys stable. They distinguish even duplicate rows.
    keyed_df = keep(pack_row(docs.where(is_long), key=F.monotonically_increasing_id()))
    long_df = keyed_df.join(
        _encode_chunked_texts(keyed_df, vocabulary, chunk_chars, overlap).hint("merge"),
        "key",
        "left",
    ).drop("key")
    combined_df = (
        short_df.union(long_df).orderBy(*(F.col("row")[name] for name in order))
        if order
        else short_df.union(long_df)
    )

    finish_udf = make_arrow_udf(
        docs.sparkSession,
        partial(vocabulary.finish, decodes),
        "ids array<int>, decoded binary",
    )
    pending_text = F.when(F.col("stitched").isNull(), valid_text("row.text")).otherwise(
        ""
    )
    encoded = finish_udf(F.struct(pending_text.alias("text"), "stitched"))
    return combined_df.select("row", encoded.alias("coded")).select("row", "coded.*")


def encode(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` without special tokens. Null or empty text yields an empty array.

    Chunking never affects the ids. A text of at most ``chunk_chars`` code points is a single chunk, and is not
    shuffled unless ``order`` lists sort columns. If chunk boundaries do not align, e.g. when a pre-token spans the
    ``overlap``, the text falls back to unchunked encoding. Duplicate rows are preserved, an existing ``ids`` column
    is replaced, and empty input yields an empty result.
    """
    return unpack_row(
        _encode_documents(docs, vocabulary, chunk_chars, overlap, order, decodes=False),
        "ids",
    )


def round_trip(
    docs: DataFrame,
    vocabulary: ByteBpe,
    results: Mapping[str, Column],
    order: Sequence[str] = (),
) -> DataFrame:
    """Encode as in ``encode`` and decode in the same pass, adding only the columns in ``results``.

    ``results`` maps column names to expressions over ``ids`` and ``decoded``. Input columns named ``ids`` or
    ``decoded`` are preserved.
    """
    encoded_df = _encode_documents(
        docs, vocabulary, CHUNK_CHARS, OVERLAP, order, decodes=True
    )
    return unpack_row(encoded_df.withColumns(dict(results)), *results)


def decode(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``ids``, which may end in an incomplete UTF-8 sequence.

    The result is null if the array or any of its ids is null. An id beyond the vocabulary raises an error.
    """
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, vocabulary.decode_ids, "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(F.col("ids")))
