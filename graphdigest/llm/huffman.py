"""Canonical length-limited Huffman codes over token ids, vectorized for batches of documents."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from graphdigest.llm.batches import BroadcastableModel, lengths_to_offsets

# The decoder reads 32 bits from a byte boundary, of which the first seven may belong to the previous code.
MAX_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal prefix code lengths, limited to ``max_bits`` bits. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in {max_bits} bits; the most allowed is {MAX_CODE_LENGTH}."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        items = np.concatenate([counts[used_ids], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def blocks(
    token_offsets: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents into blocks. Return each block's document and token offset, and each document's block offset."""
    counts = -(-np.diff(token_offsets) // block_tokens)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    block_offsets = lengths_to_offsets(counts)
    starts = (
        token_offsets[doc_indices]
        + (np.arange(len(doc_indices)) - block_offsets[doc_indices]) * block_tokens
    )
    return doc_indices, starts, block_offsets


class HuffmanCode(BroadcastableModel):
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - self.lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each string of ``_width`` bits to ``id << 5 | length`` for its first code."""
        return np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._spans
        )

    def encode(
        self, ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents, each byte-aligned. Return the bytes, document byte offsets and token bit offsets."""
        ends = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(ends[token_offsets]) + 7) // 8)
        bit_offsets = ends[:-1] + np.repeat(
            (8 * byte_offsets - ends[token_offsets])[:-1], np.diff(token_offsets)
        )

        # A code starts in one 32-bit word and may overflow into the next.
        word_indices = bit_offsets >> 5
        run_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> 32
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").view(np.uint8), byte_offsets, bit_offsets

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks into token ids, given each block's starting bit offset and token count.

        Blocks are independent, so they are decoded in lockstep with one vectorized table lookup per step.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        cursors = bit_offsets[longest_first].astype(np.int64)
        output_offsets = lengths_to_offsets(sizes)[longest_first]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))
        ids = np.empty(sizes.sum(), "<u4")
        for step, n_active in enumerate(active_counts[:-1]):
            bit_pos = cursors[:n_active]
            entries = self._table[
                (lookahead[bit_pos >> 3] << (bit_pos & 7).astype(np.uint32))
                >> (32 - self._width)
            ]
            ids[output_offsets[:n_active] + step] = entries >> 5
            bit_pos += entries & 31
        return ids
