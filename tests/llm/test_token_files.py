"""Test Huffman coding, per-word tokenization and token file round trips."""

import json
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphdigest.llm import queries, tokenizing
from graphdigest.llm.batches import lengths_to_offsets
from graphdigest.llm.corpus import tokenizer_file
from graphdigest.llm.huffman import HuffmanCode, blocks, code_lengths
from graphdigest.llm.token_files import read_token_files, write_token_files
from graphdigest.llm.tokenizing import DocumentTokenizer
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_prose,
    thorough_settings,
)
from tests.support import collect_tuples


def make_reference_encoder(name):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def get_packed_ids(tokenizer, texts):
    return [
        np.frombuffer(ids, tokenizer.id_type).tolist()
        for ids in tokenizer.pack(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(tokenizer_file(queries.BYTE_LEVEL_TOKENIZER), 0)


@pytest.fixture(scope="module")
def plain_ids():
    return make_reference_encoder(queries.BYTE_LEVEL_TOKENIZER)


@thorough_settings
@given(
    counts=st.lists(st.integers(1, 99), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    def is_valid_code(lengths):
        return sum(0.5**length for length in lengths) <= 1 and max(lengths) <= max_bits

    def count_bits(lengths):
        return sum(count * length for count, length in zip(counts, lengths))

    actual = code_lengths(np.array(counts), max_bits).tolist()
    assert is_valid_code(actual)
    assert count_bits(actual) == min(
        map(
            count_bits,
            filter(is_valid_code, product(range(1, max_bits + 1), repeat=len(counts))),
        )
    )


def test_huffman_code_matches_hand_computed_values():
    lengths = code_lengths(np.array([1, 0, 16, 2, 4, 8]), 3)
    assert lengths.tolist() == [3, 0, 1, 3, 3, 3]
    data, byte_offsets, _ = HuffmanCode(lengths).encode(
        np.array([2, 0, 5, 3]), np.array([0, 3, 4])
    )
    assert (data[:2].tolist(), byte_offsets.tolist()) == (
        [0b0_100_111_0, 0b101_00000],
        [0, 1, 2],
    )
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


@thorough_settings
@given(
    texts=st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=30), min_size=1, max_size=5
    )
)
def test_blocks_decode_independently(texts):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 14))
    ids = np.concatenate(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    data, _, bit_offsets = code.encode(ids, offsets)
    block_starts = blocks(offsets, 4)[1]
    sizes = np.diff(block_starts, append=len(ids))
    assert code.decode(data, bit_offsets[block_starts], sizes).tolist() == ids.tolist()
    assert (
        code.decode(data, bit_offsets[block_starts[-1:]], sizes[-1:]).tolist()
        == ids[block_starts[-1] :].tolist()
    )


@thorough_settings
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, plain_ids, texts
):
    assert get_packed_ids(tokenizer, texts) == list(map(plain_ids, texts))


def test_word_cache_eviction_does_not_change_ids(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 500)
    for seed in range(4):
        assert get_packed_ids(tokenizer, [make_prose(seed, 200)]) == [
            plain_ids(make_prose(seed, 200))
        ]


def test_other_tokenizer_type_falls_back_to_full_text_tokenization():
    name = "word_bpe_49k.json"
    texts = [make_prose(1, 30), "", "It's  Ünal.", ""]
    assert json.loads(tokenizer_file(name).read_text())["model"]["end_of_word_suffix"]
    assert get_packed_ids(
        DocumentTokenizer.from_file(tokenizer_file(name), 0), texts
    ) == [*map(make_reference_encoder(name), texts)]


def test_edge_case_rows_round_trip_in_doc_id_order(
    odd_docs, tokenizer, plain_ids, tmp_path
):
    write_token_files(odd_docs, tokenizer, str(tmp_path), block_tokens=50)
    rows = sorted(
        read_token_files(odd_docs.sparkSession, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *plain_ids(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    stored_table = pa.concat_tables(
        pq.ParquetFile(file).read()
        for file in sorted(tmp_path.glob("tokens/*/*.parquet"))
    )
    sorted_doc_ids = [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert (
        stored_table["doc_id"].to_pylist()
        == [row.doc_id for row in rows]
        == sorted_doc_ids
    )
    assert sum(map(len, stored_table["payload"].to_pylist())) < sum(
        row.n_tokens for row in rows
    )


def test_empty_input(spark, no_docs, tokenizer, tmp_path):
    write_token_files(no_docs, tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_on_sample_data(spark, sample_folder, sample_texts, plain_ids):
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text in sorted(sample_texts.items())
    }
    start_offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), start_offsets)
    ]
    assert (
        sorted(collect_tuples(queries.huffman_token_files(spark, sample_folder)))
        == expected
    )
