"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from graphdigest.llm.corpus import read_documents
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_low_quality_text,
    preserves_input_columns,
    make_prose,
    split_words,
    add_conflicting_columns,
    add_insults,
    write_corpus,
)
from tests.support import collect_multiset, frame, collect_tuples

COLUMNS = ("doc_id", "text", "lang", "source")


def test_filters_deduplicates_and_tokenizes_in_training_order(
    spark, tmp_path, monkeypatch
):
    clean = {100 + n: make_prose(100 + n, 80 + n) for n in range(240)} | {
        340: make_prose(340, 15_000)
    }
    toxic = {400 + n: add_insults(make_prose(400 + n, 80 + n), n, 3) for n in range(80)}
    low_quality = {500 + n: make_low_quality_text(500 + n, 80 + n) for n in range(80)}
    duplicates = {
        600: clean[300],
        601: f"{clean[301]} coda",
        602: f"prelude {clean[301]}",
    }
    rows = [
        (n, text, "en", "abcc"[n % 4])
        for n, text in (clean | toxic | low_quality | duplicates).items()
    ]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in clean | toxic | low_quality
        if n % 5
    ]
    input_dir = write_corpus(tmp_path, rows + EDGE_CASE_ROWS, labels)
    monkeypatch.setattr(
        corpus_pipeline,
        "read_documents",
        lambda *args: add_conflicting_columns(read_documents(*args)),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")

    tokenized_df = corpus_pipeline.run(session, input_dir, str(tmp_path / "out"))

    stage_id_counts = []
    input_dtypes = dict(
        add_conflicting_columns(frame(spark, [], DOCUMENT_SCHEMA)).dtypes
    )
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert dict(stage_df.dtypes) == input_dtypes | (
            {"position": "double"} if stage_name == "mixing" else {}
        )
        stage_id_counts.append(
            Counter(
                row.doc_id
                for row in stage_df.where("doc_id BETWEEN 100 AND 999").collect()
            )
        )
    assert [set(ids) for ids in stage_id_counts[:3]] == [
        {*clean, *low_quality, *duplicates},
        {*clean, *duplicates},
        {*clean},
    ]
    assert {340} < set(stage_id_counts[3]) <= set(clean) and 1 < max(
        stage_id_counts[3].values()
    ) <= 3
    assert Counter(
        (row.doc_id, row.decoded_sha256)
        for row in tokenized_df.collect()
        if row.doc_id in clean
    ) == {
        (doc_id, sha256(clean[doc_id].encode()).hexdigest()): count
        for doc_id, count in stage_id_counts[3].items()
    }
    assert preserves_input_columns(
        tokenized_df.selectExpr("*", "'' text"),
        "position",
        "ids",
        "n_tokens",
        *tokenized_df.columns[-2:],
    )

    files = sorted(tmp_path.glob("out/byte_bpe/*.parquet"))
    written_rows = [
        row
        for file in files
        for row in collect_tuples(pq.read_table(file, columns=["position", "doc_id"]))
    ]
    assert len(files) > 1 and written_rows == sorted(
        collect_tuples(stage_df.select("position", "doc_id"))
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    input_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    docs = frame(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    non_toxic_df, high_quality_df, deduped_df, mixed_df, tokenized_df = (
        stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    rows_with_words = {row for row in EDGE_CASE_ROWS if split_words(row[1])}
    assert (
        collect_multiset(non_toxic_df)
        == collect_multiset(high_quality_df)
        == Counter(EDGE_CASE_ROWS)
    )
    assert collect_multiset(deduped_df) == Counter(
        [*rows_with_words, (2, None, "en", "web")]
    )
    assert set() < set(collect_tuples(mixed_df.select(*COLUMNS))) <= rows_with_words
    assert collect_multiset(
        tokenized_df.selectExpr("doc_id", "n_tokens > 0")
    ) == Counter((row[0], bool(row[1])) for row in EDGE_CASE_ROWS)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(expression):
        return lambda spark, docs, input_dir: docs.selectExpr(f"{expression} AS doc_id")

    input_dir = write_corpus(tmp_path, [(1, "text", "en", "web")])
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_stage("doc_id + 1")), ("b", make_stage("doc_id / (doc_id - 2)"))],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", None), ("b", make_stage("doc_id * 10"))]
    )
    assert collect_tuples(corpus_pipeline.run(spark, input_dir, output_dir)) == [(20,)]
    assert sorted(path.name for path in tmp_path.glob("out/*")) == ["a", "b"]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
