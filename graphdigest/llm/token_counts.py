"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recurrence then tracks only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from graphdigest.llm.batches import BoundedCache, BroadcastableModel, make_arrow_udf
from graphdigest.llm.columns import valid_text

# SentencePiece replaces spaces with this marker, and scores unknown characters as its lowest score minus this penalty.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# (inclusive end position, (length, score, token count)). A token count of 0 denotes the unknown token.
Match = tuple[int, tuple[int, float, int]]


class UnigramVocabulary(BroadcastableModel):
    """The pieces, scores and normalisation of a SentencePiece model, interpreted as a unigram model."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self.byte_fallback = any(map(processor.is_byte, ids))
        self._alphabet = frozenset(piece for piece in self.scores if len(piece) == 1)
        self._unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        # Words can be segmented independently, and their counts cached, unless a token can span a word boundary.
        can_span_words = SPACE_MARKER not in self._alphabet or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )
        self._word = re.compile(
            r"(?s).+"
            if can_span_words
            else f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"
        )

    @classmethod
    def from_file(cls, path: str | Path) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece ``.model`` file."""
        return cls(Path(path).read_bytes())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _word_counts(self) -> BoundedCache:
        return BoundedCache(self._viterbi)

    def _matches(self, word: str) -> Iterable[Match]:
        """Return a word's matches ordered by end position, longest first, with a fallback per unknown character."""
        matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return matches
        unknown_matches = (
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self.byte_fallback else 0,
                ),
            )
            for pos, char in enumerate(word)
            if char not in self._alphabet
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, (length, score, n_tokens) in self._matches(word):
            # Position -1, before the start of the word, indexes the sentinel at the end of both lists.
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                if not n_tokens:
                    unknown_ends.add(end)
                    n_tokens = prev_end not in unknown_ends
                best_scores[end] = score
                counts[end] = counts[prev_end] + n_tokens
        return counts[-2]

    def count(self, text: str) -> int:
        """Return the number of tokens in the best segmentation of a text."""
        return sum(
            map(
                self._word_counts.__getitem__,
                self._word.findall(self._model.normalize(text)),
            )
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in an Arrow array."""
        return pa.array(map(self.count, texts.to_pylist()), pa.int64())


def with_token_counts(docs_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best-scoring segmentation of ``text``; 0 if null or empty.

    Follows unigram tokenizer rules. Ties are broken by the longest last piece, then the piece before it, and so on.
    An out-of-vocabulary character counts as one token per UTF-8 byte if the model uses byte fallback; otherwise a
    run of them counts as one token. Scores are summed in double precision. No shuffle is required.
    Duplicate rows are preserved, and an existing ``n_tokens`` column is overwritten.
    """
    count_udf = make_arrow_udf(docs_df.sparkSession, vocabulary.count_texts, "long")
    return docs_df.withColumn("n_tokens", count_udf(valid_text()))
