"""Align two tokenizers over a corpus to learn a mapping between their token ids.

Each text is split into groups at the token boundaries common to both, and every A token in a group is linked to every
B token. Most groups are regular: one A token and its twin, the B token with identical bytes. These are counted in one
vocabulary-sized vector per task. Only pairs from irregular groups are shuffled, once per block of texts containing
them. Their totals are broadcast if small enough; otherwise each is joined back to just the blocks that contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.batches import lengths_to_offsets, slice_by_bytes
from graphdigest.llm.columns import or_empty
from graphdigest.llm.token_groups import (
    TokenGroups,
    TokenizerPair,
    Vocabularies,
    sums_by_run,
)
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.runtime.workers import add_library_to_worker_path

BLOCK_BYTES = 8 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Maximum number of pair totals to broadcast, at 16 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

# Each distinct word is encoded once per slice, so larger slices save more work.
_TEXT_SLICE_BYTES = 6 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 128


@dataclass(frozen=True)
class Alignment:
    """The result of ``align_tokenizers``.

    ``pairs`` has every linked ``a_id`` and ``b_id`` with ``n_docs``, the number of documents that link them.

    ``documents`` has ``doc_id``; ``groups``, the ids formatted as ``a1,a2|b1;a3|b2,b3``; the token counts ``n_a`` and
    ``n_b``; ``n_groups``; ``n_links``; ``n_best``, the number of links whose pair has the highest ``n_docs`` for its
    A id; and ``count_sum``, the sum of ``n_docs`` over all links.
    """

    pairs: DataFrame
    documents: DataFrame


def _encode(
    tokenizers: Broadcast, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's texts with both tokenizers and assign each a ``block`` by cumulative byte size."""
    first_block = TaskContext.get().partitionId() << 32
    total_bytes = 0
    for batch in batches:
        for docs in slice_by_bytes(batch, _TEXT_SLICE_BYTES):
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(docs["text"]).to_numpy() + _ROW_BYTES
            )
            block_ids = first_block + offsets[:-1] // block_bytes
            total_bytes = offsets[-1]
            columns = [
                docs["doc_id"],
                block_ids,
                *tokenizers.value.encode(docs["text"]),
            ]
            yield pa.record_batch(columns, ["doc_id", "block", "a_ids", "b_ids"])


def _distinct_keys_per_text(
    keys: np.ndarray, texts: np.ndarray, text_count: int
) -> np.ndarray:
    """Deduplicate keys within each text and return them in ascending order."""
    composite_keys = np.sort(keys * text_count + texts)
    return composite_keys[np.diff(composite_keys, prepend=-1) != 0] // text_count


def _count_block(
    vocabularies: Vocabularies, block: pa.RecordBatch, twin_counts: np.ndarray
) -> pa.RecordBatch:
    """Count a block's documents per pair, updating ``twin_counts`` in place and returning the other pairs' counts."""
    partial_counts = []
    for docs in slice_by_bytes(block):
        groups = TokenGroups(vocabularies, docs["a_ids"], docs["b_ids"])
        (text_indices, a_ids), links = groups.regular(), groups.irregular()
        # A twin pair can also occur in an irregular group, but each document must still be counted only once.
        is_twin = vocabularies.twins[links.a_id] == links.b_id
        twin_a_ids = _distinct_keys_per_text(
            np.append(a_ids, links.a_id[is_twin]),
            np.append(text_indices, links.text[is_twin]),
            len(docs),
        )
        twin_counts += np.bincount(twin_a_ids, minlength=len(twin_counts))
        pair_keys = links.a_id * len(vocabularies.b) + links.b_id
        partial_counts.append(
            np.unique(
                _distinct_keys_per_text(
                    pair_keys[~is_twin], links.text[~is_twin], len(docs)
                ),
                return_counts=True,
            )
        )
    pair_keys, counts = map(np.concatenate, zip(*partial_counts))
    pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
    columns = [
        *np.divmod(pair_keys, len(vocabularies.b)),
        np.bincount(inverse, counts).astype(np.int64),
    ]
    return pa.record_batch(
        [pa.repeat(block["block"][0], len(pair_keys)), *columns],
        ["block", "a_id", "b_id", "n_docs"],
    )


def _count_token_pairs(
    vocabularies: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's irregular pair counts, followed by the task's twin counts with a null ``block``."""
    twins = vocabularies.value.twins
    twin_counts = np.zeros(len(twins), np.int64)
    for batch in batches:
        for block_id in batch["block"].unique():
            yield _count_block(
                vocabularies.value,
                batch.filter(pc.equal(batch["block"], block_id)),
                twin_counts,
            )
    a_ids = np.flatnonzero(twin_counts)
    columns = [
        pa.nulls(len(a_ids), pa.int64()),
        a_ids,
        twins[a_ids],
        twin_counts[a_ids],
    ]
    yield pa.record_batch(columns, ["block", "a_id", "b_id", "n_docs"])


class _PairTotals:
    """Lookup table of corpus-wide ``n_docs`` for a set of irregular pairs."""

    def __init__(self, pairs: pa.Table) -> None:
        sorted_pairs = pairs.sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        a_ids, b_ids, self._counts = (
            sorted_pairs[name].to_numpy() for name in ("a_id", "b_id", "n_docs")
        )
        self._keys = a_ids << 32 | b_ids

    def of(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        lookup_keys = pa.array(a_ids << 32 | b_ids).dictionary_encode()
        return self._counts[
            np.searchsorted(self._keys, lookup_keys.dictionary.to_numpy())
        ][lookup_keys.indices.to_numpy()]


@dataclass(frozen=True)
class _Scorer:
    """Computes document statistics from each A id's twin pair count and maximum pair count."""

    vocabularies: Vocabularies
    twin_counts: np.ndarray
    best_counts: np.ndarray

    @classmethod
    def of(cls, vocabularies: Vocabularies, pairs_df: DataFrame) -> _Scorer:
        agg_exprs = F.expr("max(IF(is_twin, n_docs, 0)) AS twin"), F.expr(
            "max(n_docs) AS best"
        )
        counts_by_id = pairs_df.groupBy("a_id").agg(*agg_exprs).toArrow()
        vectors = np.zeros((2, len(vocabularies.a)), np.int64)
        vectors[:, counts_by_id["a_id"].to_numpy()] = (
            counts_by_id["twin"].to_numpy(),
            counts_by_id["best"].to_numpy(),
        )
        return cls(vocabularies, *vectors)

    def _describe(self, docs: pa.RecordBatch, totals: _PairTotals) -> pa.RecordBatch:
        groups = TokenGroups(self.vocabularies, docs["a_ids"], docs["b_ids"])
        (text_indices, a_ids), links = groups.regular(), groups.irregular()
        counts = self.twin_counts[links.a_id]
        is_non_twin = self.vocabularies.twins[links.a_id] != links.b_id
        counts[is_non_twin] = totals.of(
            links.a_id[is_non_twin], links.b_id[is_non_twin]
        )

        def sum_by_text(
            regular_values: np.ndarray, link_values: np.ndarray
        ) -> np.ndarray:
            regular_offsets, link_offsets = (
                np.searchsorted(indices, np.arange(len(docs) + 1))
                for indices in (text_indices, links.text)
            )
            return sums_by_run(regular_values, regular_offsets) + sums_by_run(
                link_values * links.uses, link_offsets
            )

        stats = [
            *map(np.diff, (groups.a.offsets, groups.b.offsets, groups.offsets)),
            sums_by_run(groups.a.sizes * groups.b.sizes, groups.offsets),
            sum_by_text(
                (self.twin_counts == self.best_counts)[a_ids],
                counts == self.best_counts[links.a_id],
            ),
            sum_by_text(self.twin_counts[a_ids], counts),
        ]
        return pa.record_batch(
            [docs["doc_id"], *stats, groups.notation()], ["doc_id", *COUNTS, "groups"]
        )

    def describe(
        self, batches: Iterable[pa.RecordBatch], totals: _PairTotals
    ) -> Iterator[pa.RecordBatch]:
        """Compute per-document statistics. ``totals`` must cover every irregular pair in the documents."""
        return (
            self._describe(docs, totals)
            for batch in batches
            for docs in slice_by_bytes(batch)
        )


def _compute_document_stats(
    encoded_df: DataFrame,
    block_counts_df: DataFrame,
    irregular_pairs: StagedFrame,
    scorer: _Scorer,
) -> DataFrame:
    broadcast = encoded_df.sparkSession.sparkContext.broadcast
    count_exprs = (f"0L AS {name}" for name in COUNTS)
    schema = encoded_df.selectExpr(
        "doc_id", *count_exprs, "'' AS groups"
    ).schema.toNullable()
    scorer_bc = broadcast(scorer)
    if irregular_pairs.rows <= MAX_BROADCAST_PAIRS:
        totals_bc = broadcast(_PairTotals(irregular_pairs.frame.toArrow()))
        return encoded_df.mapInArrow(
            lambda batches: scorer_bc.value.describe(batches, totals_bc.value), schema
        )

    def score_block(block: pa.Table, pairs: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            scorer_bc.value.describe(block.to_batches(), _PairTotals(pairs))
        )

    pair_totals_df = lookup_join(
        block_counts_df.drop("n_docs"), irregular_pairs, ["a_id", "b_id"]
    )
    return (
        encoded_df.groupBy("block")
        .cogroup(pair_totals_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def align_tokenizers(
    docs_df: DataFrame,
    tokenizers: TokenizerPair,
    folder: str,
    block_bytes: int = BLOCK_BYTES,
) -> Alignment:
    """Align the two encodings of each full text, writing the token ids and counts to a new ``folder``.

    Special token strings are treated as plain text. A text that is null, empty or invalid UTF-8, or that does not
    round-trip through both tokenizers, has no tokens: its counts are 0 and its groups are empty. Every row counts as
    a document, including duplicates and rows with a null id. Pairs tied for the highest count all count as best.
    Other columns are ignored, and empty input gives empty output. The block size ``block_bytes`` does not affect results.
    """
    if block_bytes < 1:
        raise ValueError("A block must have room for at least one byte.")
    add_library_to_worker_path(docs_df.sparkSession)
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    doc_id_ddl = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"
    texts_df = docs_df.select(
        "doc_id", or_empty(F.try_validate_utf8(or_empty())).alias("text")
    )
    encode = partial(_encode, broadcast(tokenizers), block_bytes)
    count_pairs = partial(_count_token_pairs, broadcast(tokenizers.vocabularies))
    encoded_df = _write_and_reload(
        texts_df.mapInArrow(
            encode, f"{doc_id_ddl}, block long, a_ids binary, b_ids binary"
        ),
        f"{folder}/ids",
    )
    block_counts_df = _write_and_reload(
        encoded_df.mapInArrow(
            count_pairs, "block long, a_id long, b_id long, n_docs long"
        ),
        f"{folder}/blocks",
    )
    totals_df = block_counts_df.groupBy(
        "a_id", "b_id", F.isnull("block").alias("is_twin")
    ).agg(F.sum("n_docs").alias("n_docs"))
    pairs_df = _write_and_reload(totals_df, f"{folder}/pairs")
    irregular_pairs = stage(pairs_df.where("NOT is_twin").drop("is_twin"))
    scorer = _Scorer.of(tokenizers.vocabularies, pairs_df)
    return Alignment(
        pairs_df.drop("is_twin"),
        _compute_document_stats(encoded_df, block_counts_df, irregular_pairs, scorer),
    )
