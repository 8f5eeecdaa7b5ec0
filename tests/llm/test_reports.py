"""Test that every built-in report returns one row per document, even for edge-case or empty input."""

from collections import Counter
from functools import partial

import pytest

from graphdigest.llm import queries
from graphdigest.runtime.threads import together
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, add_conflicting_columns
from tests.support import frame, collect_tuples

REPORTS = [
    queries.curriculum_mix,
    queries.byte_bpe_round_trip,
    queries.unigram_token_counts,
    queries.hash_shards,
    queries.near_duplicate_classes,
    queries.huffman_token_files,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.divergence_rules,
    queries.spot_fingerprint_classes,
    queries.tokenizer_alignment,
]
EDGE_CASE_LABELS = [
    (1, 1, 0),
    (1, 1, 0),
    (None, 0, 1),
    (2, 0, 1),
    (3, None, 1),
    (4, 0, None),
    (6, 0, 1),
    (404, 1, 1),
]
RESULT_COLUMNS = (
    "n_bytes depth fits start taken target class_id held_out predicted n_words".split()
)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [(EDGE_CASE_ROWS, EDGE_CASE_LABELS), ([], [])],
    ids=["odd", "empty"],
)
def test_one_row_per_document(spark, tmp_path, rows, labels):
    docs = add_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA)).selectExpr(
        "*", *(f"'mine' AS {name}" for name in RESULT_COLUMNS)
    )
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def run_report(report):
        return collect_tuples(report(spark, str(tmp_path)))

    for report_rows in together(
        spark, *(partial(run_report, report) for report in REPORTS)
    ):
        assert Counter(row[0] for row in report_rows) == Counter(row[0] for row in rows)
        assert not any("mine" in row for row in report_rows)
