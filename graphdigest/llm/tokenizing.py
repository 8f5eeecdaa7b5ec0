"""Tokenization with the tokenizers library, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from graphdigest.llm.batches import (
    BroadcastableModel,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)

# Size limit for each worker's cache of words and their token ids.
MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256

_LETTER, _SIGN, _BLANK, _BREAK = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _SIGN
_BYTE_CLASSES[list(string.whitespace.encode())] = _BREAK
_BYTE_CLASSES[ord(" ")] = _BLANK


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets in UTF-8 texts that are byte-level pre-token boundaries regardless of surrounding context."""
    classes = _BYTE_CLASSES[data]
    letter = classes == _LETTER
    visible = (classes & (_LETTER | _SIGN)) > 0
    space = classes >= _BLANK
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= space[:-1] & visible[1:]
    is_boundary[1:-1] |= (
        visible[:-1] & space[1:]
        | letter[:-1] & (classes[1:] == _SIGN)
        | (classes[:-1] == _BREAK) & visible[1:]
    )
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not (definition.get("normalizer") or model.get("continuing_subword_prefix"))
        and not model.get("end_of_word_suffix")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


class DocumentTokenizer(BroadcastableModel):
    """A tokenizer that appends ``end_id`` to each document and encodes special-token strings as plain text."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition, self.end_id = definition, end_id
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._words = self._ids = pa.array([], pa.binary())

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> DocumentTokenizer:
        """Load a tokenizer from a JSON file in the tokenizers library's format."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.id_count)
            ]
        )

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, or of each whole text if per-word encoding is unsupported."""
        texts = segments.cast(pa.string()).to_pylist()
        encode = self._tokenizer.encode_batch_fast
        if not self._by_word:
            encodings = encode(texts, add_special_tokens=False)
            return pa.array(
                [
                    np.array(encoding.ids, self.id_type).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        batches = batched(texts, _WORDS_PER_CALL)
        batch_ids = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), self.id_type)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(segments)[1]
        )
        return unflatten_bytes(ids, token_offsets * ids.itemsize)

    def _places_in_memory(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, self._encode(misses)])
        return cache_indices

    def pack(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by ``end_id``, packed as bytes of ``id_type``."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            word_bounds(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._places_in_memory(words.dictionary)
        ids, word_offsets = flatten_bytes(
            self._ids.take(cache_indices[words.indices.to_numpy()])
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.id_type.itemsize
        )
        terminated_ids = np.insert(ids.view(self.id_type), offsets[1:], self.end_id)
        return unflatten_bytes(
            terminated_ids,
            (offsets + np.arange(len(offsets))) * terminated_ids.itemsize,
        )
