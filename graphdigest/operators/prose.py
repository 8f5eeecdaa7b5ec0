"""Template-based summaries in plain English. They need no LLM and refer to nodes by name rather than id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.naming import UNKNOWN_NAME
from graphdigest.functions.wording import (
    format_count,
    collect_sorted_sql,
    format_path_sentence,
    format_name_list,
    describe_lift,
)
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.operators.relevance import rank_nearest_rules
from graphdigest.operators.rules import RULE_NODES, top_rules
from graphdigest.runtime.joins import JoinSide, lookup_join, union_all
from graphdigest.settings import Mode, TextLengths

DISPLAY_NAME_SQL = f"coalesce(display_name, '{UNKNOWN_NAME}')"


def verbalize_rules(rules: DataFrame, names: JoinSide) -> DataFrame:
    """Add ``antecedent_names``, ``consequent_name`` and ``sentence``, looking up ``display_name`` by ``node_id``."""
    rule_nodes = lookup_join(
        rules.selectExpr("*", f"explode({RULE_NODES}) AS node_id"),
        names,
        "node_id",
        "left",
    )
    named_rules = rule_nodes.groupBy(*rules.columns).agg(
        F.expr(
            f"{collect_sorted_sql(DISPLAY_NAME_SQL, 'node_id', 'node_id != consequent')} AS antecedent_names"
        ),
        F.expr(
            f"max({DISPLAY_NAME_SQL}) FILTER (WHERE node_id = consequent) AS consequent_name"
        ),
    )
    sentence_sql = f"""format_string(
        'Neighbourhoods that hold %s also hold %s with confidence %.2f and lift %.2f, which is %s.',
        {format_name_list("antecedent_names")}, consequent_name, confidence, lift, {describe_lift("lift")})"""
    return named_rules.selectExpr("*", f"{sentence_sql} AS sentence")


def _select_sentence(
    frame: DataFrame,
    paragraph: int,
    position_sql: str,
    sentence_sql: str,
    *group_cols: str,
) -> DataFrame:
    return frame.selectExpr(
        *group_cols,
        f"{paragraph} AS paragraph",
        f"bigint({position_sql}) AS place",
        f"{sentence_sql} AS sentence",
    )


def _paragraph_agg(paragraph: int) -> str:
    """Return a SQL aggregate that concatenates a paragraph's sentences, or yields null if there are none."""
    return f"nullif(array_join({collect_sorted_sql('sentence', 'place', f'paragraph = {paragraph}')}, ' '), '')"


def build_general_text(
    rules: DataFrame,
    named_top_rules: DataFrame,
    evidence: DataFrame,
    lengths: TextLengths,
) -> DataFrame:
    """Return one row whose ``summary_text`` has two to four paragraphs.

    They give an overview, the strongest rules, the themes of the other top rules and, from the result
    of ``shapes.rule_evidence``, the paths that make the strongest rules plausible.
    """
    overview_sql = f"""format_string(
        'Mining the neighbourhoods of the graph found %s. Confidence, the share of cases in which a rule holds, '
        'runs from %.2f to %.2f. Lift, which compares that share with chance, runs from %.2f to %.2f.',
        {format_count("count(*)", "association rule")}, min(confidence), max(confidence), min(lift), max(lift))"""
    totals = rules.selectExpr("count(*) AS rules", f"{overview_sql} AS overview").where(
        "rules > 0"
    )

    strongest_rules = named_top_rules.where(f"rank <= {lengths.stated_rules}")
    consequent_stats = (
        named_top_rules.where(f"rank > {lengths.stated_rules}")
        .groupBy("consequent", "consequent_name")
        .agg(
            F.expr("min(rank) AS rank"),
            F.expr("count(*) AS rules"),
            F.expr("max(lift) AS lift"),
        )
    )
    consequent_sql = f"format_string('%s (%s, lift up to %.2f)', consequent_name, {format_count('rules', 'rule')}, lift)"
    consequent_list = consequent_stats.selectExpr(
        f"{collect_sorted_sql(consequent_sql, 'rank')} AS themes"
    ).where("size(themes) > 0")

    evidence_by_rule = evidence.where("path_count > 0").groupBy("rank")
    path_stats = evidence_by_rule.agg(
        F.expr("sum(path_count) AS paths"),
        F.expr("min((-path_count, relationships)) AS best"),
    )
    evidence_sql = f"""format_string('%s can be reached from %s by %s, most often along %s.',
        consequent_name, {format_name_list("antecedent_names")}, {format_count("paths", "short path")},
        array_join(best.relationships, ' and then '))"""

    sentences = union_all(
        _select_sentence(totals, 1, "0", "overview"),
        _select_sentence(strongest_rules, 2, "rank", "sentence"),
        _select_sentence(
            consequent_list,
            3,
            "0",
            f"concat('The next strongest rules point to ', {format_name_list('themes')}, '.')",
        ),
        _select_sentence(
            strongest_rules.join(path_stats, "rank"), 4, "rank", evidence_sql
        ),
    )
    return sentences.selectExpr(rf"""concat_ws('\n\n',
            coalesce({_paragraph_agg(1)}, 'Mining the neighbourhoods of the graph found no association rules.'),
            coalesce(concat('These associations are the strongest. ', {_paragraph_agg(2)}),
                     'No nodes occur together often and reliably enough, so there are no paths to describe.'),
            {_paragraph_agg(3)},
            concat('The structure of the graph makes the associations plausible, though it does not account for '
                   'their numbers. ', {_paragraph_agg(4)})
        ) AS summary_text""")


def build_personalized_texts(
    requests: DataFrame,
    named_seeds: DataFrame,
    named_paths: DataFrame,
    named_rules: DataFrame,
    lengths: TextLengths,
) -> DataFrame:
    """Return ``request_id``, ``user_id``, ``used_mode`` and a three-paragraph ``summary_text``.

    The paragraphs list the request's seeds, describe its paths from ``relevance.rank_relevant_paths``, and state
    the rules nearest to its seeds, falling back to the strongest rules in the graph. The ``path_nodes`` column
    of ``named_paths`` must contain display names.
    """
    best_path_ranks = named_paths.groupBy(
        "request_id", F.expr("node_ids[0] AS node_id")
    ).agg(F.expr("min(rank) AS told"))
    seeds_with_path_rank = named_seeds.join(
        best_path_ranks, ["request_id", "node_id"], "left"
    )
    seeds_by_request = union_all(
        named_seeds.selectExpr("request_id"),
        top_n_per_group(
            seeds_with_path_rank,
            ["told NULLS LAST", DISPLAY_NAME_SQL],
            lengths.personal_seeds,
            per=["request_id"],
        ),
    ).groupBy("request_id")
    seed_summaries = seeds_by_request.agg(
        F.expr("count_if(rank IS NULL) AS seeds"),
        F.expr(f"{collect_sorted_sql(DISPLAY_NAME_SQL, 'rank', 'rank > 0')} AS names"),
    )
    interests_sql = f"""format_string('Your interests match %s%s %s.',
        {format_count("seeds", "node")}, IF(seeds > size(names), ', among them', ':'), {format_name_list("names")})"""

    reached_nodes = union_all(
        named_seeds.selectExpr(
            "request_id", "node_id", "0 AS hops", f"{DISPLAY_NAME_SQL} AS seed"
        ),
        named_paths.selectExpr(
            "request_id",
            "end_id AS node_id",
            "size(edge_ids) AS hops",
            "path_nodes[0] AS seed",
        ),
    )
    related_rules = rank_nearest_rules(
        reached_nodes, named_rules, lengths.personal_rules
    )
    rule_sql = "format_string('This %s %s: %s', IF(hops = 0, 'involves', 'lies close to'), seed, sentence)"
    sentences = union_all(
        _select_sentence(seed_summaries, 1, "0", interests_sql, "request_id"),
        _select_sentence(
            named_paths,
            2,
            "rank",
            format_path_sentence("path_nodes", "relationships"),
            "request_id",
        ),
        _select_sentence(related_rules, 3, "rank", rule_sql, "request_id"),
    )
    paragraphs = sentences.groupBy("request_id").agg(
        *(
            F.expr(f"{_paragraph_agg(number)} AS {name}")
            for number, name in enumerate(("interests", "paths", "related"), 1)
        )
    )
    fallback_paragraph = _select_sentence(
        top_rules(named_rules, lengths.personal_rules), 3, "rank", "sentence"
    ).selectExpr(_paragraph_agg(3))
    request_paragraphs = requests.join(paragraphs, "request_id", "left").withColumn(
        "strongest", fallback_paragraph.scalar()
    )
    return request_paragraphs.selectExpr(
        "request_id",
        "user_id",
        "used_mode",
        rf"""concat_ws('\n\n',
            concat('This is your summary in ', lower(used_mode), ' mode. ',
                   coalesce(interests, 'You had no interests that match a node when you asked for it.')),
            coalesce(concat('These paths from your interests say the most. ', paths),
                     IF(used_mode = '{Mode.ASSOCIATION}',
                        'It holds no paths from your interests to other nodes of the rules.', 'It holds no paths.')),
            coalesce(concat('Some associations mined from the whole graph concern your interests. ', related),
                     concat('These associations are the strongest in the whole graph. ', strongest),
                     'Mining the graph found no association rules.')
        ) AS summary_text""",
    )
