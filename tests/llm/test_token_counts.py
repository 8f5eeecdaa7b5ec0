"""Test unigram token counts against full tokenization by the SentencePiece and tokenizers libraries."""

import struct
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from graphdigest.llm import queries
from graphdigest.llm.corpus import tokenizer_file
from graphdigest.llm.token_counts import UnigramVocabulary, with_token_counts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    preserves_input_columns,
    thorough_settings,
)
from tests.support import collect_multiset

# Serialized protobuf field that sets the SentencePiece model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def build_sentencepiece_model(scores) -> bytes:
    """Serialize a synthetic vocabulary as a SentencePiece model, with the unknown piece first."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        encoded = piece.encode()
        body = (
            bytes([0x0A, len(encoded)])
            + encoded
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        return bytes([0x0A, len(body)]) + body

    return (
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, score, 1) for piece, score in scores.items())
        + UNIGRAM_TRAINER_SPEC
    )


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model):
    return UnigramVocabulary(model)


@pytest.fixture(scope="module")
def full_count(model, vocabulary):
    """Return a token counter backed by the tokenizers library, which also sums scores in double precision."""
    min_score = min(vocabulary.scores.values())
    normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
    reserved = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    unigram = Unigram([*reserved, *vocabulary.scores.items()], 0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(normalize(text or "")))


def test_score_ties_prefer_longest_last_piece():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "bc": -2, "▁ab": -3}
    assert UnigramVocabulary(build_sentencepiece_model(scores)).count("abc") == len(
        ["▁", "a", "bc"]
    )


@thorough_settings
@given(
    scores=st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    text=st.text("ab ?", max_size=20),
)
def test_ties_and_unknown_runs_match_sentencepiece(scores, text):
    model = build_sentencepiece_model(scores)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert UnigramVocabulary(model).count(text) == len(expected)


@thorough_settings
@given(text=EDGE_CASE_TEXTS)
def test_unknown_characters_fall_back_to_bytes(vocabulary, full_count, text):
    assert vocabulary.count(text) == full_count(text)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, vocabulary, full_count):
    counts_df = with_token_counts(odd_docs, vocabulary)
    assert collect_multiset(counts_df.select("doc_id", "n_tokens")) == Counter(
        (row[0], full_count(row[1])) for row in EDGE_CASE_ROWS
    )
    assert preserves_input_columns(counts_df, "n_tokens")
    assert with_token_counts(no_docs, vocabulary).collect() == []


def test_full_text_counts_match_sentencepiece(vocabulary, sample_texts):
    # Clamp the scores: this vocabulary's -1e9 whitespace scores would swamp SentencePiece's single-precision sums.
    model = build_sentencepiece_model(
        {piece: max(score, -40_000) for piece, score in vocabulary.scores.items()}
    )
    texts = list(sample_texts.values())
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert list(map(UnigramVocabulary(model).count, texts)) == list(map(len, expected))


def test_report_on_sample_data(spark, sample_folder, sample_texts, full_count):
    expected = Counter(
        (doc_id, full_count(text)) for doc_id, text in sample_texts.items()
    )
    assert (
        collect_multiset(queries.unigram_token_counts(spark, sample_folder)) == expected
    )
