"""Quality rules by distribution divergence, in built-in functions only.

Each language has a reference: how its characters divide into classes, and how often its commonest words occur.
A document fails if either of its own histograms is too far from that in Jensen-Shannon distance. Symbol soup and
shouting show in the characters; keyword lists and a wrong language show in the words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.columns import (
    WORD,
    let,
    null_last_key,
    or_empty,
    pack_row,
    extract_terms,
    unpack_row,
    map_sliding_windows,
    words,
)
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import StagedFrame, stage

# The character classes: small or caseless letters, capitals, digits, white space and sentence marks.
# All other characters are one more class.
_CHAR_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\s\p{Z}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
)
_SYMBOLS = "#*$%&|<>"

_SHARE_DIGITS = 3

# Characters come in words, so it takes about this many to make one independent observation.
_CHARS_PER_DRAW = 6

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RuleSettings:
    """The limits of the rules.

    The base rules ask for ``min_words``, of which at most ``max_repeat_percent`` are in repeated windows. The
    divergence rules abstain on a text or reference too short for its histogram to mean much. Beyond that, their
    limits widen by ``noise_factor`` times the divergence that chance alone gives a text of that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.28
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    min_reference_words: int = 2_000
    noise_factor: float = 1.5


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def _normalize_histogram(histogram: Column) -> Column:
    def divided(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
        )

    return let(histogram, divided)


def _count_chars(text: Column, members: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def char_histogram(text: Column) -> Column:
    """Count the code points of a text by character class.

    Runs of small ASCII letters and blanks are counted and removed first, which leaves little for the slower patterns.
    """

    def counts(rest: Column) -> Column:
        small, capitals, digits, spaces, marks = (
            _count_chars(rest, members) for members in _CHAR_CLASSES
        )
        removed = F.octet_length(text) - F.octet_length(rest)
        blanks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return let(
            blanks,
            lambda some: F.array(
                small + removed - some, capitals, digits, spaces + some, marks
            ),
        )

    listed = let(F.regexp_replace(text, "[a-z ]+", ""), counts)
    return let(
        listed,
        lambda some: F.array_append(
            some, F.length(text) - _array_sum(some).cast("int")
        ),
    )


def word_histogram(text: Column, common: Column) -> Column:
    """Count each of the ``common`` words in a text, and last all its other words."""

    def counts(slots: Column) -> Column:
        def per_word(hits: Column) -> Column:
            each = F.transform(
                common, lambda _, n: F.size(hits) - F.size(F.array_remove(hits, n + 1))
            )
            return F.array_append(each, F.size(slots) - F.size(hits))

        return let(F.array_remove(slots, 0), per_word)

    return let(
        F.transform(
            extract_terms(text), lambda word: F.array_position(common, word).cast("int")
        ),
        counts,
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance of two histograms, from 0 if proportional to 1 if disjoint; null if either is empty."""

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(side == 0, 0.0).otherwise(side * F.log2(2 * side / (p + q)))
                for side in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    _normalize_histogram(counts),
                    _normalize_histogram(reference),
                    divergence,
                )
            )
        )
    )


def repeated_window_words(text_words: Column, width: int = 3) -> Column:
    """Count the words that lie in a window of ``width`` words found more than once, by sorting the windows."""

    def starts_of_twins(ordered: Column, grams: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda _, n: (grams[n] == F.get(grams, n - 1))
            | (grams[n] == F.get(grams, n + 1)),
        )
        return F.transform(
            twins, lambda twin: F.substring_index(twin, " ", -1).cast("int")
        )

    def covered(ordered: Column) -> Column:
        grams = F.transform(
            ordered, lambda window: F.substring_index(window, " ", width)
        )
        starts = let(grams, lambda some: starts_of_twins(ordered, some))
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda at: F.sequence(at, at + width - 1))
                )
            )
        )

    # A window is written as its words and then its start, since strings sort many times faster than structs.
    written = map_sliding_windows(
        text_words,
        width,
        lambda window, start: F.concat_ws(" ", *window, start.cast("string")),
    )
    return let(F.sort_array(written), covered)


def _base_counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    repeated_lines = let(
        lines, lambda some: F.size(some) - F.size(F.array_distinct(some))
    )

    def counts(some: Column) -> Column:
        letters = F.length(F.concat_ws("", some))
        symbols = _count_chars(text, _SYMBOLS)
        values = (
            F.size(some),
            letters,
            symbols,
            repeated_lines,
            repeated_window_words(some),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return let(words(text), counts)


def build_language_references(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> StagedFrame:
    """Describe every ``lang`` with enough words by all of its documents. Null is a language.

    The character reference holds each class's median share of a document, so junk in the corpus hardly moves it.
    Shares are rounded, which keeps the state of an exact median bounded. The word reference is a plain sum.
    """
    language = null_last_key("lang").alias("language")
    chars = (
        docs.select(
            language,
            F.posexplode(_normalize_histogram(char_histogram(or_empty()))).alias(
                "slot", "share"
            ),
        )
        .groupBy("language", "slot", F.round("share", _SHARE_DIGITS).alias("share"))
        .count()
        .groupBy("language", "slot")
        .agg(F.percentile("share", 0.5, F.col("count")).alias("share"))
        .groupBy("language")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, share))).share AS reference_chars"
            )
        )
    )
    # A null word stands for all words, so that one aggregation gives both the total and the top of the list.
    closed = F.array_append(extract_terms(), F.lit(None).cast("string"))
    listed = docs.select(language, F.posexplode(closed).alias("earlier_words", "word"))
    commonest = (
        listed.groupBy("language", "word")
        .agg(F.expr("sum(IF(word IS NULL, earlier_words, 1)) AS uses"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY language ORDER BY uses DESC, word) AS place",
        )
        .where(f"place <= {settings.common_words + 1}")
        .groupBy("language")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, word, uses)) FILTER (WHERE word IS NOT NULL)) AS top"
            ),
            F.expr("sum(IF(word IS NULL, uses, -uses)) AS other_uses"),
            F.max("uses").alias("all_uses"),
        )
        .where(F.col("all_uses") >= settings.min_reference_words)
        .selectExpr(
            "language",
            "top.word AS common_words",
            "array_append(top.uses, other_uses) AS reference_words",
        )
    )
    return stage(commonest.join(chars, "language"))


def _divergence(
    histogram: Column, reference: Column, fewest: int, limit: float, noise_factor: float
) -> Column:
    def judge(counts: Column) -> Column:
        size = _array_sum(counts)
        by_chance = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * size)
        distance = F.when(size >= fewest, jensen_shannon_distance(counts, reference))
        return F.struct(
            distance.alias("distance"),
            F.sqrt(limit**2 + noise_factor * by_chance).alias("limit"),
        )

    return let(histogram, judge)


def apply_rules(
    docs: DataFrame,
    references: StagedFrame | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Add the ``COUNTS``, ``base_failed``, ``char_distance``, ``word_distance`` and the verdict ``kept``.

    The counts are of words; their code points; symbols; lines with a word that equal an earlier line; and words in
    repeated windows of three. ``references`` may come from a trusted corpus, and by default come from ``docs``.

    A null or empty text has counts of 0 and fails the base rules. A distance is null, and rejects nothing, if the
    text is too short or its language has no reference. Equally common words enter a reference in code point order.
    Repeated rows each get their own result, and a given column of the same name is replaced.
    """
    text, noise = F.col("text"), settings.noise_factor
    rows = pack_row(docs, language=null_last_key("lang"), text=or_empty())
    rows = lookup_join(
        rows,
        references or build_language_references(docs, settings),
        "language",
        "left",
    )
    by_chars = _divergence(
        char_histogram(text),
        F.col("reference_chars"),
        settings.min_histogram_chars,
        settings.max_char_distance,
        noise * _CHARS_PER_DRAW,
    )
    by_words = _divergence(
        word_histogram(text, F.col("common_words")),
        F.col("reference_words"),
        settings.min_histogram_words,
        settings.max_word_distance,
        noise,
    )
    # Behind a generator the measures are computed once, even if a later filter on the verdict is pushed down.
    measures = F.struct(
        _base_counts(text).alias("counts"),
        by_chars.alias("chars"),
        by_words.alias("words"),
    )
    too_repetitive = f"100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    judged = (
        rows.select("row", F.inline(F.array(measures)))
        .selectExpr(
            "*",
            "counts.*",
            "chars.distance AS char_distance",
            "words.distance AS word_distance",
        )
        .selectExpr(
            "*", f"n_words < {settings.min_words} OR {too_repetitive} AS base_failed"
        )
        .selectExpr(
            "*",
            "(char_distance > chars.limit OR word_distance > words.limit) IS TRUE AS diverges",
        )
        .selectExpr("*", "NOT (base_failed OR diverges) AS kept")
    )
    return unpack_row(
        judged, *COUNT_COLUMNS, "base_failed", "char_distance", "word_distance", "kept"
    )
