"""Generate summary texts with a language model in a resumable job.

Model calls are slow, expensive and can fail, so responses are cached by prompt hash and committed in small batches.
Each run sends only the prompts with no cached response. Failures are recorded with their error and do not abort the job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.graph import Graph
from graphdigest.operators.prompts import TextGenerator, generate_texts
from graphdigest.operators.requests import SeededRequests
from graphdigest.plans.general import summary_prompt
from graphdigest.plans.personalized import request_prompts
from graphdigest.runtime.joins import get_parallelism, lookup_join, semi_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, scratch_folder, stage
from graphdigest.runtime.threads import together
from graphdigest.sources.store import Store, append, overwrite

# Tables for the full model call history and the per-prompt results of the last completed run.
CALLS = "writer_calls"
TEXTS = "written_texts"

GENERAL_KEY = "general"

_CALL_SCHEMA = "prompt_hash string, summary_text string, error string, attempt bigint"


@dataclass(frozen=True)
class GenerationLimits:
    """Concurrency and batch size limits for text generation.

    ``callers`` is the number of concurrent tasks, by default enough to use all cores. Per commit, each task handles about
    ``batch_prompts`` prompts or ``batch_bytes`` bytes, whichever is less, which bounds the work lost on interruption.
    """

    callers: int | None = None
    batch_prompts: int = 100
    batch_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.batch_prompts,
                self.batch_bytes,
                1 if self.callers is None else self.callers,
            )
            < 1
        ):
            raise ValueError(f"All limits must be positive, got {self}.")


def summary_prompts(graph: Graph, seeded_requests: SeededRequests) -> DataFrame:
    """Return the general summary prompt and the per-request prompts, keyed by ``summary_key``."""
    general, personalized = together(
        graph.spark,
        lambda: summary_prompt(graph),
        lambda: request_prompts(graph, seeded_requests),
    )
    return union_all(
        personalized.selectExpr(
            "string(request_id) AS summary_key", "* EXCEPT (request_id)"
        ),
        general.selectExpr(f"'{GENERAL_KEY}' AS summary_key", "*"),
    )


def _find_pending_prompts(hashed_prompts: DataFrame, store: Store) -> StagedFrame:
    """Return one ``prompt_row`` and ``size`` per distinct uncached prompt, without shuffling the prompt text."""
    distinct_prompts = hashed_prompts.groupBy("prompt_hash").agg(
        F.expr("min(prompt_row) AS prompt_row"),
        F.expr("max(octet_length(prompt)) AS size"),
    )
    cached_hashes = (
        store.read(CALLS, _CALL_SCHEMA).where("error IS NULL").select("prompt_hash")
    )
    return stage(
        distinct_prompts.join(cached_hashes, "prompt_hash", "anti").drop("prompt_hash")
    )


def _generate_in_batches(
    hashed_prompts: DataFrame,
    pending: StagedFrame,
    generator: TextGenerator,
    store: Store,
    limits: GenerationLimits,
) -> Store:
    """Generate and commit pending texts one batch at a time. Prompts are partitioned by batch so each is read once."""
    spark = hashed_prompts.sparkSession
    num_tasks = limits.callers or get_parallelism(spark)
    total_bytes, max_prompt_bytes = pending.frame.agg(
        F.sum("size"), F.max("size")
    ).first()
    num_batches = math.ceil(
        max(pending.rows / limits.batch_prompts, total_bytes / limits.batch_bytes)
        / num_tasks
    )
    batch_expr = f"pmod(xxhash64(prompt_hash), {num_batches}) AS wave"
    batched_prompts = semi_join(hashed_prompts, pending, "prompt_row").selectExpr(
        "prompt_hash", "prompt", batch_expr
    )
    with scratch_folder(spark) as scratch:
        # The Parquet reader loads thousands of rows at a time, so cap each file at the batch byte limit.
        writer = batched_prompts.write.option(
            "maxRecordsPerFile", max(1, limits.batch_bytes // max(max_prompt_bytes, 1))
        )
        writer.parquet(scratch / "prompts", partitionBy="wave")
        for partition_dir in scratch.matches("prompts/wave=*"):
            prompts = spark.read.schema("prompt_hash string, prompt string").parquet(
                scratch / f"prompts/{partition_dir}"
            )
            results = generate_texts(
                prompts.repartition(num_tasks, "prompt_hash"), generator
            )
            store = store.commit(
                **{
                    CALLS: append(
                        results.selectExpr("*", f"{store.number}L AS attempt")
                    )
                }
            )
    return store


def write_summary_texts(
    prompts: DataFrame,
    generator: TextGenerator,
    output: str,
    limits: GenerationLimits = GenerationLimits(),
) -> DataFrame:
    """Generate a ``summary_text`` per ``prompt``. The ``status`` is ``written``, or ``failed`` with an ``error``.

    Duplicate prompts share one call, and null prompts are treated as empty strings. Prompts with a response cached in
    ``output`` are never resent, so use a new folder when switching models. The result is also stored there as
    ``written_texts``, with a ``prompt_hash`` in place of each prompt.
    """
    store = Store.open(prompts.sparkSession, output)
    key_exprs = (
        "sha2(prompt, 256) AS prompt_hash",
        "monotonically_increasing_id() AS prompt_row",
    )
    hashed_prompts = keep(prompts.fillna("", "prompt").selectExpr("*", *key_exprs))
    if (pending := _find_pending_prompts(hashed_prompts, store)).rows:
        store = _generate_in_batches(hashed_prompts, pending, generator, store, limits)

    calls = semi_join(store.read(CALLS, _CALL_SCHEMA), hashed_prompts, "prompt_hash")
    latest_results = stage(
        calls.groupBy("prompt_hash").agg(
            F.expr("max_by(struct(summary_text, error), attempt) AS last")
        )
    )
    texts = lookup_join(hashed_prompts, latest_results, "prompt_hash").select(
        *map(hashed_prompts.__getitem__, prompts.columns),
        F.expr("IF(last.error IS NULL, 'written', 'failed') AS status"),
        "last.*",
        "prompt_hash",
    )
    store.commit(**{TEXTS: overwrite(texts.drop("prompt"))})
    return texts.drop("prompt_hash")
