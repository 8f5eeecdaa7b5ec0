"""Column expressions for text, and helpers for adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[\p{L}\p{M}\p{N}]+"


def or_empty(text: Column | str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def valid_text(text: Column | str = "text") -> Column:
    """Apply ``or_empty`` and replace invalid UTF-8, which Python would reject, with the replacement character."""
    return F.make_valid_utf8(or_empty(text))


def words(text: Column | str = "text") -> Column:
    """Split the text on ASCII whitespace, without normalisation."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def extract_terms(text: Column | str = "text") -> Column:
    """Extract lowercase alphanumeric terms from the text."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(TERM), 0)


def hash_elements(values: Column) -> Column:
    """Return the 64-bit hash of every element of an array."""
    return F.transform(values, lambda value: F.xxhash64(value))


def map_sliding_windows(
    values: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, start)`` to each sliding window of ``width`` elements in an array bound by ``let``."""
    first_elements = F.slice(
        values, 1, F.greatest(F.size(values) - (width - 1), F.lit(0))
    )
    return F.transform(
        first_elements,
        lambda first, i: func([first, *(values[i + k] for k in range(1, width))], i),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate it for each element when it is used in a higher-order function's lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_last_key(column: Column | str) -> Column:
    """Return a non-null join key that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), column), F.lit("1"))


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row(df: DataFrame, *names: str) -> DataFrame:
    """Reverse ``pack_row``, keeping the added columns in ``names``, which replace input columns of the same name."""
    input_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *names
    )
