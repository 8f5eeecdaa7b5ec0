"""NumPy kernels for the n-gram Jaccard join: MinHash band hashes and exact similarity within a tile of texts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from graphdigest.llm.batches import lengths_to_offsets

# Number of distinct n-gram columns per matrix multiplication.
_COLUMN_BATCH_SIZE = 1024


class Banding(NamedTuple):
    """LSH parameters: texts are candidates if all ``rows`` MinHash values match in any of their ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that finds a pair at the ``threshold`` with probability ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts of this similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def _hash_multipliers(count: int, salt: str) -> np.ndarray:
    return np.array(
        [xxhash.xxh64_intdigest(salt.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def _hash_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened n-gram hashes and their count per text. Each text needs at least ``width`` word hashes."""
    words = texts.flatten().to_numpy().view(np.uint64)
    lengths = texts.value_lengths().to_numpy()
    ngrams = np.zeros(len(words), np.uint64)
    within_text = np.ones(len(words), bool)
    for shift, multiplier in enumerate(_hash_multipliers(width, "n-gram")):
        ngrams[: len(words) - shift] += words[shift:] * multiplier
        if shift:
            within_text[np.cumsum(lengths) - shift] = False
    return ngrams[within_text], lengths - (width - 1)


def band_hashes(banding: Banding, width: int, texts: pa.Array) -> pa.Array:
    """Return one 64-bit hash per band for each list of word hashes. Each band uses a different hash function."""
    ngrams, counts = _hash_ngrams(texts, width)
    keys = (ngrams >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1]
    n_hashes = math.prod(banding)
    permuted = np.empty_like(keys)
    signatures = np.empty((n_hashes, len(texts)), np.uint64)
    for row, multiplier in enumerate(
        _hash_multipliers(n_hashes, "order").astype(np.uint32)
    ):
        signatures[row] = np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts
        )
    hashes = (
        (signatures * _hash_multipliers(n_hashes, "band")[:, None])
        .reshape(*banding, -1)
        .sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * banding.bands, hashes.T.ravel().view(np.int64)
    )


def jaccard_similarity_matrix(
    texts: pa.Array, width: int, left: slice, right: slice
) -> np.ndarray:
    """Return the Jaccard similarity matrix between two slices of ``texts``, using their full n-gram sets.

    N-grams that occur in the same texts are merged into one weighted column, so a shared passage costs the same as a
    single n-gram.
    """
    ngrams, counts = _hash_ngrams(texts, width)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_ids = np.repeat(np.arange(len(texts)), counts)[order]
    is_first = np.concatenate([[True], ngrams[1:] != ngrams[:-1]])
    is_distinct = is_first | (np.diff(text_ids, prepend=-1) != 0)
    is_first = is_first[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids)
    starts = np.flatnonzero(is_first)

    text_set_hashes = np.add.reduceat(
        _hash_multipliers(len(texts), "text")[text_ids], starts
    )
    shared = np.flatnonzero(np.diff(starts, append=len(text_ids)) > 1)
    _, first_indices, weights = np.unique(
        text_set_hashes[shared], return_index=True, return_counts=True
    )
    ngram_to_column = np.full(len(starts), -1)
    ngram_to_column[shared[first_indices]] = np.arange(len(first_indices))
    columns = ngram_to_column[np.cumsum(is_first) - 1]
    text_ids = text_ids[columns >= 0]
    columns = columns[columns >= 0]

    overlaps = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    for offset in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[offset : offset + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(texts), len(batch_weights)))
        in_batch = (columns >= offset) & (columns < offset + len(batch_weights))
        incidence[text_ids[in_batch], columns[in_batch] - offset] = 1
        overlaps += (incidence[left] * batch_weights) @ incidence[right].T
    for size, row in zip(set_sizes[left], overlaps):
        row /= size + set_sizes[right] - row
    return overlaps


def find_component_leaders(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    leaders = np.full(len(adjacency), -1)
    for leader in range(len(adjacency)):
        frontier = [leader] if leaders[leader] < 0 else []
        while len(frontier):
            leaders[frontier] = leader
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (leaders < 0))
    return leaders
