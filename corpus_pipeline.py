"""Turn raw documents into training tokens: filter by toxicity and quality, deduplicate, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables.
Both classifiers are trained on the documents in that directory, since those are the ones its labels refer to.

All stages tolerate edge cases. Null text is treated as empty: the classifiers score it normally, all empty texts
count as duplicates, and mixing never samples them. Long texts are not truncated. Duplicate rows are reduced to one.
A null source is treated as a separate source, and null labels are excluded from training. Extra columns pass through
unchanged, unless one of the last two stages adds a column with the same name. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from graphdigest.llm.corpus import read_documents, read_labels
from graphdigest.llm.jaccard_join import drop_near_duplicates
from graphdigest.llm.mixing import mix_sources
from graphdigest.llm.quality_classifier import drop_low_quality, train_quality
from graphdigest.llm.queries import CURRICULUM, with_round_trip_digests
from graphdigest.llm.toxicity import drop_toxic, train_toxicity
from graphdigest.runtime.files import Folder, ScratchFolder
from graphdigest.runtime.session import build_session
from graphdigest.runtime.staging import new_staging_path

TRAINING_ORDER = ("position", "source", "doc_id")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier. Duplicates and empty texts are scored normally."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
        ),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Duplicates and empty texts are scored normally."""
    return drop_low_quality(
        docs,
        train_quality(
            read_documents(spark, sf_dir), read_labels(spark, sf_dir, "quality")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and return the rows in training order.

    ``position`` (0 to 1) preserves that order regardless of file read order. Texts with no words are never sampled.
    """
    return mix_sources(docs, CURRICULUM, with_position=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, plus digests of the IDs and of the decoded text.

    If there is a ``position`` column, rows are returned in training order. Null or empty text yields no tokens.
    """
    return with_round_trip_digests(
        docs, TRAINING_ORDER if "position" in docs.columns else ()
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage is checkpointed to ``output/<stage>``. ``output`` defaults to a new path in the shared staging directory.
    Checkpoints are published only when complete and finished stages are skipped, so reuse ``output`` to resume a run.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = Folder(spark, output or new_staging_path(spark, "corpus"))
    for stage_name, stage_fn in STAGES:
        if not output_dir.exists(stage_name):
            with ScratchFolder(spark, output_dir.location) as temp_dir:
                stage_fn(spark, docs, sf_dir).write.parquet(temp_dir / stage_name)
                output_dir.publish(f"{temp_dir.name}/{stage_name}", stage_name)
        docs = spark.read.parquet(output_dir / stage_name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage: a new one, or that of a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output)
