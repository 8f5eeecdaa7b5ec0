"""Predefined corpus reports ``(spark, folder) -> DataFrame``, each with one row per document or vector.

The SQL constants are equivalent DuckDB queries for the report columns that plain SQL can express.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.llm import byte_bpe, quality_classifier, token_alignment, toxicity
from graphdigest.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    tokenizer_file,
)
from graphdigest.llm.embedding_dedup import link_embeddings
from graphdigest.llm.jaccard_join import jaccard_join
from graphdigest.llm.mixing import plan_mix
from graphdigest.llm.quality_rules import COUNT_COLUMNS, apply_rules
from graphdigest.llm.sharding import text_bytes, write_shards
from graphdigest.llm.spot_signatures import fingerprint_classes, with_fingerprints
from graphdigest.llm.token_counts import UnigramVocabulary, with_token_counts
from graphdigest.llm.token_files import read_token_files, write_token_files
from graphdigest.llm.token_groups import TokenizerPair
from graphdigest.llm.tokenizing import DocumentTokenizer
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import new_staging_path, stage

# Weights at the start, middle and end of training, assigned to sources round-robin. They average 5, 2 and 1:
# high-weight sources decay over time, and low-weight sources ramp up late.
CURRICULUM = ((6, 5.25, 3.5), (1.5, 2, 2.5), (0.5, 0.75, 2))

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 0

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

DOCUMENT_AND_SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""

BASE_RULE_COUNTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [one FOR one IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(one, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS gram
    FROM places WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM grams QUALIFY count(gram) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id
"""


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the data mix across sources and report the words ``taken`` per document, ordered by first position."""
    mix_plan = plan_mix(
        read_documents(spark, folder).select("doc_id", "text", "source"), CURRICULUM
    )
    taken_expr = "size * array_size(positions) AS taken"
    report = mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def with_round_trip_digests(docs: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Add multilingual byte-level BPE ``ids``, ``n_tokens``, and SHA-256 digests of the ids and the decoded text."""
    vocabulary = byte_bpe.ByteBpe.from_file(tokenizer_file(MULTILINGUAL_RANKS))
    output_columns = {
        "ids": F.col("ids"),
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return byte_bpe.round_trip(docs, vocabulary, output_columns, order_by)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    encoded = with_round_trip_digests(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in the best unigram segmentation of each document."""
    vocabulary = UnigramVocabulary.from_file(tokenizer_file(PIECE_MODEL))
    return with_token_counts(read_documents(spark, folder), vocabulary).select(
        "doc_id", "n_tokens"
    )


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards, read it back, and report each document's shard and that shard's statistics."""
    sharded_docs, shards = write_shards(
        read_documents(spark, folder), new_staging_path(spark, "shards")
    )
    shard_stats = stage(
        shards.selectExpr(
            "shard", "depth", "n_docs AS shard_docs", "n_bytes AS shard_bytes", "fits"
        )
    )
    joined = lookup_join(
        sharded_docs.select("doc_id", "shard", text_bytes().alias("n_bytes")),
        shard_stats,
        "shard",
        "left",
    )
    return joined.select("doc_id", "n_bytes", *shard_stats.frame.columns)


def huffman_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset and checksum."""
    tokenizer = DocumentTokenizer.from_file(
        tokenizer_file(BYTE_LEVEL_TOKENIZER), END_ID
    )
    write_token_files(
        read_documents(spark, folder),
        tokenizer,
        output_path := new_staging_path(spark, "tokens"),
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are ``held_out`` from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(0, 5)
    model = toxicity.train_toxicity(
        docs, read_labels(spark, folder, "toxic").where(~held_out)
    )
    return _select_predictions(
        toxicity.with_toxicity(docs, model), held_out, toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality. One quarter of the documents are ``held_out`` from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    model = quality_classifier.train_quality(
        docs, read_labels(spark, folder, "quality").where(~held_out)
    )
    return _select_predictions(
        quality_classifier.with_quality(docs, model),
        held_out,
        quality_classifier.THRESHOLD,
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, the cluster size, and the document's link count."""
    return jaccard_join(read_documents(spark, folder))


def spot_fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fingerprint and the cluster of similar fingerprints assigned by the pruned search."""
    return fingerprint_classes(
        with_fingerprints(read_documents(spark, folder).select("doc_id", "text"))
    )


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base rules and the reference distributions for its language."""
    evaluated = apply_rules(
        read_documents(spark, folder).select("doc_id", "text", "lang")
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98, marking the lowest id per connected component as kept."""
    return link_embeddings(read_embeddings(spark, folder), within="label")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its alignment links are."""
    tokenizers = TokenizerPair.from_files(
        tokenizer_file(BYTE_LEVEL_TOKENIZER), tokenizer_file(PIECE_MODEL)
    )
    aligned = token_alignment.align_tokenizers(
        read_documents(spark, folder), tokenizers, new_staging_path(spark, "tokens")
    )
    digest_expr = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    return aligned.documents.selectExpr("doc_id", *token_alignment.COUNTS, digest_expr)
