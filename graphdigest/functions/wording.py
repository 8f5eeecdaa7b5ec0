"""SQL fragments that format lists, rules and paths as readable text. Arguments are SQL expressions."""

from __future__ import annotations


def format_name_list(names: str) -> str:
    """Format a non-empty array as ``A``, ``A and B`` or ``A, B and C``."""
    leading_names = f"array_join(slice({names}, 1, size({names}) - 1), ', ')"
    return f"IF(size({names}) = 1, {names}[0], concat({leading_names}, ' and ', element_at({names}, -1)))"


def format_count(count: str, noun: str) -> str:
    """Format a count with a singular or plural noun, such as ``1 path`` or ``1,200 paths``."""
    return f"format_string('%,d {noun}%s', {count}, IF({count} = 1, '', 's'))"


def collect_sorted_sql(text: str, sort_key: str, condition: str = "true") -> str:
    """Build an aggregate that collects ``text`` into an array sorted by ``sort_key``. Intended for small groups."""
    return f"sort_array(collect_list(struct({sort_key} AS place, {text} AS text)) FILTER (WHERE {condition})).text"


def format_path_line(captions: str, edge_types: str) -> str:
    """Format a path as ``A -[TYPE]- B``."""
    segment = f"concat(coalesce(caption, '(no caption)'), coalesce(concat(' -[', get({edge_types}, i), ']- '), ''))"
    return f"array_join(transform({captions}, (caption, i) -> {segment}), '')"


def format_path_sentence(names: str, edge_types: str) -> str:
    """Format a one- or two-hop path as a sentence."""
    suffix = f"IF(size({edge_types}) = 1, '', format_string(', which is linked by %s to %s', {edge_types}[1], {names}[2]))"
    return f"format_string('%s is linked by %s to %s%s.', {names}[0], {edge_types}[0], {names}[1], {suffix})"


def describe_lift(lift: str) -> str:
    """Map a lift value to a description of the association's strength."""
    return f"""CASE WHEN {lift} >= 10 THEN 'far more often than chance'
                    WHEN {lift} >= 2 THEN 'clearly more often than chance'
                    WHEN {lift} > 1 THEN 'somewhat more often than chance'
                    ELSE 'no more often than chance' END"""
