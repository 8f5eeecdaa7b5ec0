"""Tests for the content of summary prompts and generated texts."""

import re

from graphdigest import Graph, MiningSettings, Mode, TextLengths
from graphdigest.operators.prompts import write_texts
from graphdigest.plans.general import summary_prompt, summary_text
from graphdigest.plans.personalized import build_interests_text
from graphdigest.runtime.threads import together
from tests.support import frame, collect_tuples

KNOWN_MODES = ("Strict", "Loose", "Association")


def format_path_line(captions, edge_types):
    display_captions = [caption or "(no caption)" for caption in captions]
    return display_captions[0] + "".join(
        f" -[{edge_type}]- {caption}"
        for edge_type, caption in zip(edge_types, display_captions[1:])
    )


def check_prompt(on_odd, row, paths):
    """Assert that the row's counts and prompt match the expected rules and profiles and the given paths."""
    rule_lines = [line for _, line in sorted(on_odd.stated("rule_text"))]
    profiles = on_odd.stated("node_profiles")
    rule_section, profile_section, path_section, instructions = row[3].split("\n\n# ")
    assert row[:3] == (len(rule_lines), len(profiles), len(paths))
    assert rule_section.endswith("\n".join(rule_lines))
    for node_id, name, props in profiles:
        assert (
            f"{node_id} | {name} | {'; '.join(f'{key} = {value}' for key, value in props)}"
            in profile_section
        )
    assert path_section.endswith("\n".join(format_path_line(*path) for path in paths))
    assert "two to four paragraphs" in instructions


def get_text_requests(on_odd):
    return {
        request_id: user_id
        for request_id, user_id, _, mode, wants_text in on_odd.stated(
            "distinct_requests"
        )
        if wants_text and mode in KNOWN_MODES
    }


def test_general_text_includes_top_rules_and_their_paths(on_odd):
    ((text,),) = on_odd["general_summary_text"]
    assert 2 <= len(text.split("\n\n")) <= 4
    assert all(row[5] in text for row in on_odd["rule_sentences"] if row[0] <= 5)
    assert "can be reached from" in text and str(2**62) not in text


def test_association_texts_are_specific_to_their_seeds(cinema):
    def get_paragraphs(name):
        ((text,),) = collect_tuples(
            build_interests_text(
                cinema,
                {"Person": [name]},
                Mode.ASSOCIATION,
                TextLengths(personal_paths=2),
            )
        )
        return text.split("\n\n")

    (_, eve_paths, eve_rules), (_, cy_paths, cy_rules) = together(
        cinema.spark, lambda: get_paragraphs("Eve"), lambda: get_paragraphs("Cy")
    )
    assert (
        "Eve is linked by DIRECTED to Dawn: Part 1." in eve_paths
        and "Cy is linked" not in eve_paths
    )
    assert eve_paths.count("Eve is linked") == cy_paths.count("Cy is linked") == 2
    assert (
        eve_rules.count("This involves Eve:")
        == cy_rules.count("This involves Cy:")
        == 3
    )


def test_graph_without_rules_produces_prompt_and_text(cinema):
    graph = Graph(
        cinema.nodes,
        cinema.edges,
        cinema.catalog,
        MiningSettings(start_support=0.5, max_steps=0),
    )
    assert collect_tuples(summary_prompt(graph))[0][:3] == (0, 0, 0)
    ((text,),) = collect_tuples(summary_text(graph))
    assert "no association rules" in text and len(text.split("\n\n")) == 2


def test_write_texts_applies_writer_to_prompts(spark):
    prompts_df = frame(
        spark, [(1, "first"), (2, "second")], "request_id long, prompt string"
    )
    texts_df = write_texts(
        prompts_df, lambda batch: [prompt.upper() for prompt in batch]
    )
    assert sorted(collect_tuples(texts_df)) == [(1, "FIRST"), (2, "SECOND")]
