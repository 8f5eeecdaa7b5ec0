"""Column expressions that parse and serialize the JSON records of a graph dump."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields needed to validate a record, and the full record schema.
IDENTITY_FIELDS = "kind: string, id: bigint, src: bigint, dst: bigint, type: string"
RECORD_FIELDS = f"{IDENTITY_FIELDS}, labels: array<string>, props: map<string, string>"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(line_col: str, fields: str = RECORD_FIELDS) -> Column:
    """Parse a line into a record, returning null unless the line is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in
    an array and followed by a sentinel element, which parses as the second item only if nothing lies between.
    The sentinel contains the line's hash, so the input cannot spoof it. Fields of the wrong type parse as null.
    """
    line_hash = F.expr(f"xxhash64({line_col})")
    wrapped_json = F.expr(
        f"""concat('[', {line_col}, ',{{"id":', xxhash64({line_col}), '}}]')"""
    )
    items = F.from_json(wrapped_json, f"array<struct<{fields}>>", STRICT_JSON)

    def extract_single_record(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["id"] == line_hash),
            F.get(parsed, 0),
        )

    # Bind the array to a lambda variable so the JSON is parsed once rather than once per reference.
    return F.get(F.transform(F.array(items), extract_single_record), 0)


def record_validation_error(record: str) -> Column:
    """Return a parsed record's rejection reason, or null if it is valid. Applies row-level checks only."""
    return F.expr(f"""CASE
            WHEN {record} IS NULL THEN 'malformed'
            WHEN {record}.kind IS NULL OR {record}.kind NOT IN ('node', 'edge') THEN 'unknown_kind'
            WHEN {record}.id IS NULL THEN 'incomplete'
            WHEN {record}.kind = 'edge' AND ({record}.src IS NULL OR {record}.dst IS NULL OR {record}.type IS NULL)
                THEN 'incomplete'
        END""")


def record_properties(record: str) -> Column:
    """Return a parsed record's properties, or an empty map if missing. Duplicate keys keep their last value."""
    props = f"{record}.props"
    has_later_duplicate = (
        f"array_contains(slice(map_keys({props}), i + 2, size({props})), entry.key)"
    )
    return F.expr(f"""CASE
            WHEN {props} IS NULL THEN map()
            WHEN size({props}) < 2 OR size(array_distinct(map_keys({props}))) = size({props}) THEN {props}
            ELSE map_from_entries(filter(map_entries({props}), (entry, i) -> NOT {has_later_duplicate}))
        END""")


def format_record(kind: str, *field_exprs: str) -> Column:
    """Serialize the given SQL expressions and non-null ``props`` as a JSON line, also escaping Unicode line breaks."""
    props = "map_filter(props, (key, value) -> value IS NOT NULL) AS props"
    line = F.expr(
        f"to_json(struct('{kind}' AS kind, {', '.join(field_exprs)}, {props}))"
    )
    for code_point in (0x85, 0x2028, 0x2029):
        line = F.replace(line, F.lit(chr(code_point)), F.lit(f"\\u{code_point:04x}"))
    return line
