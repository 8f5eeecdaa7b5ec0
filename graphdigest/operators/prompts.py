"""Prompt construction and LLM text generation for summaries.

Prompt size is bounded regardless of graph size: a prompt contains the top rules, a sample of paths and the
profiles of the rule nodes, whose count is limited by the minimum support.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from graphdigest.functions.wording import collect_sorted_sql, format_path_line
from graphdigest.runtime.joins import get_parallelism, union_all
from graphdigest.runtime.workers import add_library_to_worker_path

# Returns the generated text for one prompt, or raises an exception.
TextGenerator = Callable[[str], str]

# Format arguments: antecedent, consequent, confidence, lift and support.
RULE_LINE = "['%s'] --> ['%d'], %.6f, %.6f, %.6f"

RULES_HEADING = "# Association rules\nEach line gives: [antecedent ids] --> [consequent id], confidence, lift, support."
PROFILES_HEADING = (
    "# Nodes in the rules\nEach entry gives: id | display name | properties."
)
PATHS_HEADING = (
    "# Paths\nEach line gives the nodes and edge types of one path in the graph."
)
INSTRUCTIONS = """# What to write
Write two to four paragraphs for a technical report.
State which nodes are associated, and how strong each association is.
Use the paths only as context for why an association is plausible; they say nothing about its numbers.
Call nodes by their names, never by their ids.
Invent nothing: mention only the nodes, links and values given above."""


def format_rule_lines(ranked_rules: DataFrame) -> DataFrame:
    """Return ``rank`` and ``rule_line``, the rule formatted as one line of text."""
    antecedent = F.array_join(F.expr("CAST(antecedent AS array<string>)"), "', '")
    line = F.format_string(
        RULE_LINE, antecedent, "consequent", "confidence", "lift", "support"
    )
    return ranked_rules.select("rank", line.alias("rule_line"))


def _mining_sections(ranked_rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row with a struct of the ``rules`` and ``profiles`` arrays shared by all prompts."""
    properties_sql = "array_join(transform(props, entry -> concat(entry.key, ' = ', entry.value)), '; ')"
    profile_sql = f"concat_ws(' | ', string(node_id), coalesce(display_name, '(no name)'), {properties_sql})"
    entries = union_all(
        format_rule_lines(ranked_rules),
        profiles.selectExpr("node_id", f"{profile_sql} AS profile"),
    )
    rules_agg = collect_sorted_sql("rule_line", "rank", "rank IS NOT NULL")
    profiles_agg = collect_sorted_sql("profile", "node_id", "node_id IS NOT NULL")
    return entries.selectExpr(
        f"struct({rules_agg} AS rules, {profiles_agg} AS profiles) AS mined"
    )


def _format_section(heading: str, lines_sql: str) -> Column:
    return F.concat_ws("\n", F.lit(heading), F.expr(lines_sql))


def build_prompts(
    ranked_rules: DataFrame,
    profiles: DataFrame,
    ranked_paths: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return ``rule_count``, ``profile_count``, ``path_count`` and ``prompt``.

    Without ``requests`` the result is a single row. Otherwise it has one row per request, which keeps the
    request's columns and uses the paths matching its ``request_id``.
    """
    paths_agg = F.expr(
        f"{collect_sorted_sql(format_path_line('path_nodes', 'relationships'), 'rank')} AS paths"
    )
    if requests is None:
        prompt_inputs = ranked_paths.agg(paths_agg)
    else:
        prompt_inputs = requests.join(
            ranked_paths.groupBy("request_id").agg(paths_agg), "request_id", "left"
        )
    sections = [
        _format_section(RULES_HEADING, "mined.rules"),
        _format_section(PROFILES_HEADING, "mined.profiles"),
        _format_section(PATHS_HEADING, "paths"),
        F.lit(INSTRUCTIONS),
    ]
    return prompt_inputs.withColumn(
        "mined", _mining_sections(ranked_rules, profiles).scalar()
    ).select(
        *(requests.columns if requests is not None else ()),
        F.expr("size(mined.rules) AS rule_count"),
        F.expr("size(mined.profiles) AS profile_count"),
        F.expr("coalesce(array_size(paths), 0) AS path_count"),
        F.concat_ws("\n\n", *sections).alias("prompt"),
    )


def write_texts(
    prompts: DataFrame, writer: Callable[[Sequence[str]], Sequence[str]]
) -> DataFrame:
    """Replace ``prompt`` with the ``summary_text`` returned by ``writer``, such as an LLM response.

    ``writer`` runs on the executors, one batch of prompts at a time, and is called again if a task is retried.
    """
    schema = StructType(
        [*prompts.drop("prompt").schema, StructField("summary_text", StringType())]
    )

    def generate_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="prompt").assign(
                summary_text=list(writer(batch["prompt"].tolist()))
            )

    return prompts.repartition(get_parallelism(prompts.sparkSession)).mapInPandas(
        generate_summaries, schema
    )


def _try_generate(
    writer: TextGenerator, prompt: str
) -> tuple[bytes | None, bytes | None]:
    """Call ``writer`` and return ``(text, None)`` on success or ``(None, error)`` on failure, UTF-8 encoded."""
    try:
        if not isinstance(response := writer(prompt), str):
            raise TypeError(
                f"The writer returned {type(response).__name__} instead of a text."
            )
        return response.encode(), None
    except Exception as error:
        return None, "".join(traceback.format_exception_only(error)).strip().encode(
            errors="replace"
        )


def _generate_batches(
    writer: TextGenerator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        results = zip(
            *(_try_generate(writer, prompt.as_py()) for prompt in batch["prompt"])
        )
        texts, errors = (pa.array(column, pa.string()) for column in results)
        yield batch.drop_columns("prompt").append_column(
            "summary_text", texts
        ).append_column("error", errors)


def generate_texts(prompts: DataFrame, writer: TextGenerator) -> DataFrame:
    """Replace ``prompt`` with the ``summary_text`` that ``writer`` returns or the ``error`` that it raises.

    Calls run on the executors, sequentially within each partition. A failed call does not affect the others.
    """
    add_library_to_worker_path(prompts.sparkSession)
    schema = (
        StructType([*prompts.drop("prompt").schema])
        .add("summary_text", "string")
        .add("error", "string")
    )
    return prompts.mapInArrow(partial(_generate_batches, writer), schema)
