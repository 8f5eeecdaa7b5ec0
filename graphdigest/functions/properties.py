"""Column expressions for property maps and declared property lists. Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate properties for a node's name, in priority order.
NAMING_PROPERTIES = ("name", "title", "label", "id", "uid", "username", "code")

# Case-insensitive sentinel for a missing value.
PLACEHOLDER = "unknown"


def _is_placeholder_sql(value_col: str) -> str:
    """Return a SQL predicate that matches the placeholder. The length check avoids lowercasing long strings."""
    return f"(octet_length({value_col}) <= {4 * len(PLACEHOLDER)} AND lower({value_col}) = '{PLACEHOLDER}')"


def is_placeholder(value_col: str) -> Column:
    """Check whether a value is the placeholder, ignoring case but not whitespace."""
    return F.expr(_is_placeholder_sql(value_col))


def placeholder_count(props_col: str = "props") -> Column:
    """Count the placeholder values in a property map."""
    return F.expr(
        f"size(filter(map_values({props_col}), value -> {_is_placeholder_sql('value')}))"
    )


def sorted_properties(props_col: str = "props") -> Column:
    """Return the non-null properties as an array of key-value structs, sorted by key."""
    return F.expr(
        f"sort_array(filter(map_entries({props_col}), entry -> entry.value IS NOT NULL))"
    )


def known_properties(props_col: str = "props") -> Column:
    """Return the same entries as ``sorted_properties``, excluding placeholder values."""
    return F.expr(
        f"sort_array(filter(map_entries({props_col}), entry -> NOT {_is_placeholder_sql('entry.value')}))"
    )


def parse_property_list(text_col: str) -> Column:
    """Parse a catalog field such as ``[born, name]`` into an ordered array of names. Null yields an empty array."""
    entries = f"split(translate(coalesce({text_col}, ''), '[]', ''), ',')"
    trimmed = (
        rf"transform({entries}, entry -> regexp_replace(entry, r'(?U)^\s+|\s+$', ''))"
    )
    return F.expr(f"array_remove({trimmed}, '')")


def format_property_list(names_col: str) -> Column:
    """Serialize an array of property names as a catalog field. Inverse of ``parse_property_list``."""
    return F.expr(f"concat('[', array_join({names_col}, ', '), ']')")


def default_property(names_col: str) -> Column:
    """Select a label's naming property: the highest-priority candidate present, falling back to its first property."""
    preferred = ", ".join(f"'{name}'" for name in NAMING_PROPERTIES)
    matches = f"filter(array({preferred}), name -> array_contains({names_col}, name))"
    return F.expr(f"get(concat({matches}, {names_col}), 0)")
