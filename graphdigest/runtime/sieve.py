"""A Bloom filter in built-in functions, which keeps most rows that a join would drop out of its shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.staging import StagedFrame

# The most 64-bit words in a filter, which is broadcast. Each is meant for four keys.
BLOOM_FILTER_WORDS = 1 << 20

# With more keys than this, over a sixth of the unwanted rows would pass.
MAX_BLOOM_FILTER_KEYS = 16 * BLOOM_FILTER_WORDS


def add_bloom_filter_flag(rows: DataFrame, wanted: StagedFrame, key: str) -> DataFrame:
    """Add ``may_be_wanted``, which holds for every row whose ``key`` occurs in ``wanted`` and for few others.

    The filter is bounded, so with very many wanted keys more rows pass in vain.
    """
    word = f"pmod(xxhash64({key}), {min(wanted.rows // 4 + 1, BLOOM_FILTER_WORDS)}) AS word"
    bits = " | ".join(
        f"shiftleft(1L, pmod(hash({seed}, {key}), 64))" for seed in range(4)
    )
    sieve = wanted.frame.groupBy(F.expr(word)).agg(F.expr(f"bit_or({bits}) AS held"))
    passes = f"(({bits}) & ~coalesce(held, 0)) = 0 AS may_be_wanted"
    return (
        rows.selectExpr("*", word)
        .join(F.broadcast(sieve), "word", "left")
        .selectExpr(*rows.columns, passes)
    )
