"""Test token alignment against a reference implementation that enumerates every link in every text."""

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphdigest.llm import queries, token_alignment
from graphdigest.llm.corpus import tokenizer_file
from graphdigest.llm.token_alignment import align_tokenizers
from graphdigest.llm.token_groups import TokenGroups, TokenizerPair, Vocabularies
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    thorough_settings,
)
from tests.support import collect_multiset, collect_tuples

TOKENIZER_FILES = [queries.BYTE_LEVEL_TOKENIZER, queries.PIECE_MODEL]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.from_files(*map(tokenizer_file, TOKENIZER_FILES))


@pytest.fixture(scope="module")
def plain_groups():
    """Return a function that splits a text into aligned (tokenizer A ids, tokenizer B ids) groups."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILES[0])))
    tokenizer_b = SentencePieceProcessor(str(tokenizer_file(TOKENIZER_FILES[1])))
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def group_tokens(text):
        ids = [
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
            tokenizer_b.encode(text or ""),
        ]
        # A byte-level token has one character per byte.
        tokens = [
            list(map(tokenizer_a.id_to_token, ids[0])),
            [piece_to_bytes(tokenizer_b.id_to_piece(n)) for n in ids[1]],
        ]
        if not text or b"".join(tokens[1]) != f" {text}".encode():
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in tokens]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = [([], []) for _ in shared_boundaries]
        for side in (0, 1):
            group_index = 0
            for token_id, end in zip(ids[side], end_offsets[side]):
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return groups

    return group_tokens


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment(docs, group_tokens):
    grouped = [(doc_id, group_tokens(text)) for doc_id, text in docs]
    links = [
        [(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids]
        for _, groups in grouped
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            notation(groups),
        )
        for (doc_id, groups), doc_links in zip(grouped, links)
    ]
    return rows, Counter((*pair, count) for pair, count in counts.items())


@thorough_settings
@given(text=EDGE_CASE_TEXTS)
def test_groups_end_at_shared_token_boundaries(tokenizers, plain_groups, text):
    texts = ["", text, "▁", text[::-1]]
    actual = TokenGroups(
        tokenizers.vocabularies, *tokenizers.encode(pa.array(texts))
    ).notation()
    assert actual.to_pylist() == [notation(plain_groups(t)) for t in texts]


def test_long_misaligned_run_is_linked_without_enumerating_pairs():
    vocabularies = Vocabularies([b"a", b"ab"], [b"a", b"ba"])
    repeats = 100_000
    a_ids = pa.array([b"\1\0" * repeats + b"\0\0"])
    b_ids = pa.array([b"\0\0" + b"\1\0" * repeats])
    _, *links = TokenGroups(vocabularies, a_ids, b_ids).irregular()
    assert list(zip(*links)) == [
        (0, 0, 1),
        (0, 1, repeats),
        (1, 0, repeats),
        (1, 1, repeats**2),
    ]


@pytest.mark.parametrize("block_bytes", [1, 2_000, 1 << 30])
def test_alignment_without_broadcast_is_independent_of_block_size(
    spark, tokenizers, plain_groups, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", 0)
    texts = [make_prose(n, 3 * n) for n in range(40)] + [
        "1 11 111 1111 2111 1",
        "lololololo lo olololo",
        "世界 é éé",
    ]
    expected_rows, expected_pairs = reference_alignment(enumerate(texts), plain_groups)
    alignment = align_tokenizers(
        documents(spark, texts), tokenizers, str(tmp_path), block_bytes
    )
    assert (
        collect_multiset(alignment.documents) == Counter(expected_rows)
        and collect_multiset(alignment.pairs) == expected_pairs
    )


def test_identical_tokens_skip_pair_shuffle(spark, tokenizers, tmp_path):
    alignment = align_tokenizers(
        documents(spark, ["the cat and the dog"] * 50), tokenizers, str(tmp_path)
    )
    assert [row[2] for row in collect_tuples(alignment.pairs)] == [50] * 4
    assert (
        spark.read.parquet(str(tmp_path / "blocks"))
        .where("block IS NOT NULL")
        .isEmpty()
    )


def test_edge_case_rows_match_reference(odd_docs, tokenizers, plain_groups, tmp_path):
    expected_rows, expected_pairs = reference_alignment(
        [row[:2] for row in EDGE_CASE_ROWS], plain_groups
    )
    alignment = align_tokenizers(
        odd_docs.selectExpr("*", "1 AS block", "2 AS groups"), tokenizers, str(tmp_path)
    )
    assert (
        collect_multiset(alignment.documents) == Counter(expected_rows)
        and collect_multiset(alignment.pairs) == expected_pairs
    )


def test_texts_that_do_not_round_trip_have_no_tokens(spark, tmp_path):
    # The first text is deliberately invalid UTF-8.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "array(CAST(X'61FF62' AS string), 'a▁b', NULL)[id] AS text"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        collect_tuples(queries.tokenizer_alignment(spark, str(tmp_path)))
    ) == [(n, *[0] * 6, "") for n in range(3)]


def test_report_on_sample_data(spark, sample_folder, sample_texts, plain_groups):
    rows, _ = reference_alignment(sample_texts.items(), plain_groups)
    expected = Counter(
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest()) for row in rows
    )
    assert (
        collect_multiset(queries.tokenizer_alignment(spark, sample_folder)) == expected
    )
