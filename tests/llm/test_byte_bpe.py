"""Tests that chunked BPE encoding matches tiktoken and that decoding restores the original bytes."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from pyspark.sql import functions as F

from graphdigest.llm import byte_bpe, queries
from graphdigest.llm.columns import pack_row
from graphdigest.llm.corpus import tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    make_prose,
    thorough_settings,
)
from tests.support import collect_multiset, frame, collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe.from_file(tokenizer_file(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    encoder = tiktoken.Encoding(
        "t",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: tuple(encoder.encode_ordinary(text or ""))


@thorough_settings
@given(text=EDGE_CASE_TEXTS)
def test_single_chunk_matches_tiktoken_and_round_trips(vocabulary, plain_ids, text):
    token_ids = vocabulary.encode_texts(pa.array([text]))
    assert tuple(token_ids[0].as_py()) == plain_ids(text)
    assert vocabulary.decode_ids(token_ids)[0].as_py() == text.encode()


def test_token_ids_are_independent_of_chunk_boundaries(spark, vocabulary, plain_ids):
    rng = Random(3)
    fragments = [
        "'ll",
        "'",
        "l",
        " ",
        "  ",
        "\n",
        "é",
        "🎬",
        "12",
        "!",
        "the",
        " word",
        "࢏",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += ["a" * 99, "go" + " " * 99 + "on", "ab " * 16, "ab " * 16 + "c"]
    encoded = byte_bpe.encode(
        documents(spark, texts), vocabulary, chunk_chars=16, overlap=12
    )
    assert dict(collect_tuples(encoded.select("doc_id", "ids"))) == {
        n: plain_ids(text) for n, text in enumerate(texts)
    }


def test_chunked_encoding_merges_prose_but_skips_text_with_oversized_pre_token(
    spark, vocabulary
):
    keyed_docs = pack_row(
        documents(spark, [make_prose(1, 2_000), "a" * 500]), key=F.col("doc_id")
    )
    assert collect_tuples(
        byte_bpe._encode_chunked_texts(keyed_docs, vocabulary, 100, 32).select("key")
    ) == [(0,)]


def test_round_trips_edge_case_rows(odd_docs, vocabulary, plain_ids):
    decoded_df = byte_bpe.decode(byte_bpe.encode(odd_docs, vocabulary), vocabulary)
    expected = Counter(
        (doc_id, plain_ids(text), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert collect_multiset(decoded_df.select("doc_id", "ids", "decoded")) == expected
    assert preserves_input_columns(decoded_df, "ids", "decoded")


def test_decode_returns_raw_bytes_and_propagates_nulls(spark, vocabulary):
    ids_df = frame(
        spark,
        [(1, [vocabulary.ranks[b"\xc3"]]), (2, None), (3, [None]), (4, [])],
        "n int, ids array<int>",
    )
    decoded_df = byte_bpe.decode(ids_df.coalesce(1), vocabulary).select("n", "decoded")
    assert dict(collect_tuples(decoded_df)) == {1: b"\xc3", 2: None, 3: None, 4: b""}


def test_empty_input(no_docs, vocabulary):
    assert (
        byte_bpe.decode(byte_bpe.encode(no_docs, vocabulary), vocabulary).collect()
        == []
    )


def test_report_matches_tiktoken_on_sample_data(
    spark, sample_folder, sample_texts, plain_ids
):
    def build_expected_row(doc_id, text):
        ids = plain_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_multiset(
        queries.byte_bpe_round_trip(spark, sample_folder)
    ) == Counter(build_expected_row(*doc) for doc in sample_texts.items())


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary, plain_ids):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS string) AS text"
    )
    assert collect_tuples(byte_bpe.encode(docs, vocabulary).select("ids")) == [
        (plain_ids("a\ufffdb"),)
    ]


def test_sorted_round_trip_has_at_most_one_python_eval_per_stage(
    odd_docs, vocabulary, capsys
):
    result_df = byte_bpe.round_trip(
        odd_docs, vocabulary, {"found": F.col("decoded")}, order=["doc_id"]
    )
    result_df.explain()
    stages = capsys.readouterr().out.split("Exchange")
    assert max(stage.count("ArrowEvalPython") for stage in stages) == 1
    rows = collect_tuples(result_df.select("doc_id", "text", "found"))
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert all(
        decoded == (text or "").encode() for _, text, decoded in rows
    ) and preserves_input_columns(result_df, "found")
