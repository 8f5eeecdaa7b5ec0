"""Vectorised cross-tokenizer alignment: encode a batch of texts with two tokenizers, then group and link the tokens."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphdigest.llm.batches import (
    BroadcastableModel,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from graphdigest.llm.tokenizing import DocumentTokenizer

# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order, starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Separators in the group notation: within a side, between sides, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


def _byte_level_entries(tokenizer_json: str, vocab_size: int) -> list[bytes]:
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    tokens = map(Tokenizer.from_str(tokenizer_json).id_to_token, range(vocab_size))
    return [
        bytes(char_to_byte[char] for char in token or "" if char in char_to_byte)
        for token in tokens
    ]


def _piece_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    piece = processor.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if processor.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )


def sums_by_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment of ``values`` delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


class Vocabulary:
    """A tokenizer's id-to-bytes mapping and the dtype used to pack its ids."""

    def __init__(self, entries: list[bytes]) -> None:
        self.entries = pa.array(entries, pa.binary())
        self.lengths = np.array([len(entry) for entry in entries], np.int32)
        self.id_type = np.dtype("<u2" if len(entries) <= 1 << 16 else "<u4")

    def __len__(self) -> int:
        return len(self.lengths)

    def unpack(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        data, offsets = flatten_bytes(packed_ids)
        return (
            data.view(self.id_type).astype(np.int64),
            offsets // self.id_type.itemsize,
        )

    def spells(self, packed_ids: pa.Array, texts: pa.Array) -> pa.Array:
        """Return whether each text's token ids decode back to exactly that text."""
        ids, offsets = self.unpack(packed_ids)
        data, byte_offsets = flatten_bytes(self.entries.take(ids))
        return pc.equal(
            unflatten_bytes(data, byte_offsets[offsets]), texts.cast(pa.binary())
        )


class Vocabularies(BroadcastableModel):
    """The vocabularies ``a`` and ``b``. ``twins`` maps each A id to the B id with identical bytes, or -1 if none."""

    def __init__(self, a_entries: list[bytes], b_entries: list[bytes]) -> None:
        self.a = Vocabulary(a_entries)
        self.b = Vocabulary(b_entries)
        # Byte-fallback tokens have the lowest ids, so a normal piece with the same bytes overwrites them here.
        bytes_to_id = {entry: token_id for token_id, entry in enumerate(b_entries)}
        self.twins = np.array([bytes_to_id.get(entry, -1) for entry in a_entries])

    @cached_property
    def symbols(self) -> pa.Array:
        """Lookup table of strings for every combination of decimal token id and trailing separator."""
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(len(self.a), len(self.b)))
                for sep in _SEPARATORS
            ]
        )


class TokenizerPair(BroadcastableModel):
    """A Hugging Face byte-level BPE tokenizer (A) and a SentencePiece model that adds a leading space (B)."""

    def __init__(self, tokenizer_json: str, model_proto: bytes) -> None:
        self._a = DocumentTokenizer(tokenizer_json, end_id=0)
        self._piece_model = model_proto
        b_entries = [
            _piece_bytes(self._b, token_id) for token_id in range(len(self._b))
        ]
        self.vocabularies = Vocabularies(
            _byte_level_entries(tokenizer_json, self._a.id_count), b_entries
        )
        self._by_word = not any(b" " in entry.lstrip(b" ") for entry in b_entries)

    @classmethod
    def from_files(
        cls, bpe_path: str | Path, sentencepiece_path: str | Path
    ) -> TokenizerPair:
        """Load a Hugging Face tokenizer JSON file and a SentencePiece model."""
        return cls(
            Path(bpe_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._piece_model)

    def _pack_pieces(self, prefixed_texts: pa.Array) -> pa.Array:
        """Return packed B ids, encoding each distinct word only once if no piece spans a word boundary."""
        (data, offsets), id_type = (
            flatten_bytes(prefixed_texts),
            self.vocabularies.b.id_type,
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_boundary[2:]
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded_words = self._b.encode(
            [word[1:] for word in words.dictionary.to_pylist()], num_threads=1
        )
        byte_offsets = (
            lengths_to_offsets([len(ids) for ids in encoded_words]) * id_type.itemsize
        )
        ids, byte_offsets = flatten_bytes(
            unflatten_bytes(
                np.fromiter(chain.from_iterable(encoded_words), id_type), byte_offsets
            ).take(words.indices)
        )
        return unflatten_bytes(ids, byte_offsets[np.searchsorted(boundaries, offsets)])

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the packed A and B ids of each space-prefixed text. Both are empty if either fails to round-trip."""
        a, b = self.vocabularies.a, self.vocabularies.b
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        a_ids = pc.binary_slice(self._a.pack(prefixed_texts), 0, -a.id_type.itemsize)
        b_ids = self._pack_pieces(prefixed_texts)
        is_lossless = pc.and_(
            a.spells(a_ids, prefixed_texts), b.spells(b_ids, prefixed_texts)
        )
        return [pc.if_else(is_lossless, ids, b"") for ids in (a_ids, b_ids)]


class Links(NamedTuple):
    """Token id pairs sorted by ``text`` index. ``uses`` is the number of times a pair is linked within one group."""

    text: np.ndarray
    a_id: np.ndarray
    b_id: np.ndarray
    uses: np.ndarray


class _TokenizerSide:
    """One tokenizer's tokens, with their ``group`` indices and the groups' end indices (``lasts``) and ``sizes``."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, ends_group: np.ndarray
    ) -> None:
        self.ids = ids
        self.offsets = offsets
        self.ends_group = ends_group
        self.group = np.cumsum(ends_group) - ends_group
        self.lasts = np.flatnonzero(ends_group)
        self.sizes = np.diff(self.lasts, prepend=-1)

    def distinct(
        self, group_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct id in the groups selected by the mask."""
        token_mask = group_mask[self.group]
        keys, counts = np.unique(
            self.group[token_mask] << 32 | self.ids[token_mask], return_counts=True
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


class TokenGroups:
    """The tokens of a batch of texts, split into groups at every byte offset where both tokenizers end a token."""

    def __init__(
        self, vocabularies: Vocabularies, a_ids: pa.Array, b_ids: pa.Array
    ) -> None:
        self._vocabularies = vocabularies
        a = vocabularies.a.unpack(a_ids)
        b = vocabularies.b.unpack(b_ids)
        a_ends = lengths_to_offsets(vocabularies.a.lengths[a[0]])
        b_ends = lengths_to_offsets(vocabularies.b.lengths[b[0]])
        boundary_counts = np.zeros(a_ends[-1] + 1, np.int8)
        boundary_counts[a_ends] += 1
        boundary_counts[b_ends] += 1
        self.a = _TokenizerSide(*a, boundary_counts[a_ends[1:]] == 2)
        self.b = _TokenizerSide(*b, boundary_counts[b_ends[1:]] == 2)
        self.offsets = np.searchsorted(self.a.lasts, self.a.offsets)
        self._text = np.repeat(np.arange(len(a_ids)), np.diff(self.offsets))
        ends_with_twins = (
            vocabularies.twins[self.a.ids[self.a.lasts]] == self.b.ids[self.b.lasts]
        )
        self._is_regular = ends_with_twins & (self.a.sizes == 1)

    def regular(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and A id of each group consisting of one A token and its byte-identical B token."""
        return self._text[self._is_regular], self.a.ids[self.a.lasts[self._is_regular]]

    def irregular(self) -> Links:
        """Cross-join the A and B ids in each irregular group, aggregating duplicates to keep long groups cheap."""
        a_groups, a_ids, a_counts = self.a.distinct(~self._is_regular)
        b_groups, b_ids, b_counts = self.b.distinct(~self._is_regular)
        b_ids_per_group = np.bincount(b_groups, minlength=len(self._text))
        fanout = b_ids_per_group[a_groups]
        a_indices = np.repeat(np.arange(len(a_ids)), fanout)
        b_indices = (
            np.arange(len(a_indices))
            + (
                lengths_to_offsets(b_ids_per_group)[a_groups]
                - lengths_to_offsets(fanout)[:-1]
            )[a_indices]
        )
        return Links(
            self._text[a_groups][a_indices],
            a_ids[a_indices],
            b_ids[b_indices],
            a_counts[a_indices] * b_counts[b_indices],
        )

    def notation(self) -> pa.Array:
        """Format the groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a = self.a
        b = self.b
        n_separators = len(_SEPARATORS)
        offsets = a.offsets + b.offsets
        symbol_indices = np.empty(offsets[-1], np.int64)
        symbol_indices[np.arange(len(a.ids)) + (b.lasts + 1 - b.sizes)[a.group]] = (
            a.ids * n_separators + a.ends_group
        )
        symbol_indices[np.arange(len(b.ids)) + (a.lasts + 1)[b.group]] = (
            b.ids * n_separators + 2 * b.ends_group
        )
        symbol_indices[np.unique(offsets)[1:] - 1] += 1
        data, byte_offsets = flatten_bytes(
            self._vocabularies.symbols.take(symbol_indices)
        )
        return unflatten_bytes(data, byte_offsets[offsets]).cast(pa.string())
