"""Small input tables for tests. All names, events and malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import combinations
from random import Random

START = datetime(2026, 3, 1, 23, 30, tzinfo=UTC)

CINEMA_CATALOG = [
    (0, "Person", "name"),
    (1, "Director", "code"),
    (2, "Film", "title"),
    (3, "City", "code"),
    (4, "Tag", "weight"),
]
CINEMA_NODES = [
    (1, ["Person"], {"name": "Ada"}),
    (2, ["Person"], {"name": "O'Bo", "hair": "unknown"}),
    (3, ["Person"], {"name": "Cy", "hair": "UNKNOWN"}),
    (4, ["Person"], {"name": "ADA"}),
    (5, ["Person"], {"hair": "red"}),
    (6, ["Film"], {"title": "Dawn: Part 1"}),
    (7, ["Film"], {"id": "f7", "title": "Dusk"}),
    (8, ["City"], {"code": "ATH"}),
    (9, ["Director", "Person"], {"name": "Eve", "code": "E9"}),
    (10, ["Tag"], {"weight": "3"}),
    (11, ["Ghost"], {"name": "Boo"}),
    (12, [], {}),
]
CINEMA_EDGES = [
    (101, 1, 6, "ACTED_IN", {}),
    (102, 1, 7, "ACTED_IN", {}),
    (103, 2, 6, "ACTED_IN", {}),
    (104, 2, 7, "ACTED_IN", {}),
    (105, 3, 6, "ACTED_IN", {}),
    (106, 3, 8, "LIVES_IN", {}),
    (107, 1, 8, "LIVES_IN", {}),
    (108, 9, 6, "DIRECTED", {}),
    (109, 9, 6, "ACTED_IN", {}),
    (110, 5, 7, "ACTED_IN", {}),
    (111, 7, 10, "TAGGED", {}),
    (112, 11, 8, "NEAR", {}),
    (113, 12, 8, "NEAR", {}),
]

NAMES = [
    "Ada",
    "ADA",
    "O'Bo",
    "Dawn: Part 1",
    "Åse ",
    "Лев",
    "星影 🎬",
    "unknown",
    "",
    "x",
    "${env:HOME}",
    "a\\b\n",
]
LABEL_LINES = [
    "label",
    "Person",
    "City",
    None,
    "Land",
    "label",
    "City",
    "It's",
    "Bare",
    "Unlisted",
]
TYPE_LINES = [
    ("label", "properties"),
    ("City", "[ code ,\tname, ]"),
    ("Person", "[[born], [name], name]"),
    ("City", "[code]"),
    ("Land", "tier, anthem"),
    ("It's", "[it's]"),
    ("Bare", "[]"),
    ("Ghost", "[name]"),
    (None, None),
]


def make_edge_rows(pairs, edge_type="LINK"):
    return [
        (edge_id, src, dst, edge_type, {}) for edge_id, (src, dst) in enumerate(pairs)
    ]


def _make_edge_case_graph(rng: Random, num_people: int):
    """Build a graph of people, cities and countries.

    Includes self-loops, parallel edges, dangling edges, a chain and disconnected components.
    """
    countries = [-7, 2**62]
    cities = [10, 11, 12, 13]
    missing_city = 13
    nodes = [
        (country, ["Land"], {"tier": f"Tier {country % 5}", "anthem": "Unknown"})
        for country in countries
    ]
    nodes += [
        (city, ["Cap:ital", "City"][city % 2 :], {"name": f"Town {city}", "code": None})
        for city in cities
    ]
    nodes = [node for node in nodes if node[0] != missing_city]
    links = [(city, countries[city % 2], "IN") for city in cities] + [
        (10, -7, "IN"),
        (-7, 10, "NEAR"),
        (10, 10, "NEAR"),
    ]
    label_choices = [["Person"]] * 6 + [
        ["It's", "Person", None, "Person"],
        ["It's"],
        ["Bare", "Unlisted"],
        ["Ghost"],
        [],
    ]
    person_ids = list(range(100, 100 + num_people))
    for person in person_ids:
        props = {
            key: rng.choice([*NAMES, None])
            for key in ("name", "it's", "City")
            if rng.random() < 0.7
        }
        if rng.random() < 0.6:
            props["name"] = f"Person {person}"
        nodes.append((person, rng.choice(label_choices), props))
        city = rng.choice(cities)
        links += [(person, city, "LIVES_IN")] * rng.choice([0, 1, 1, 1, 1, 2])
        links += [(countries[city % 2], person, "HAS")] * (rng.random() < 0.8)
        links += [
            (
                person,
                rng.choice([person, 100, 100, 101, 999, *person_ids[:20]]),
                "KNOWS",
            )
        ] * rng.choice([0, 1, 2])
    nodes += [
        (node, ["Person"], {"name": f"Hermit {node}"}) for node in range(500, 512)
    ]
    links += [(node, node + 1, "KNOWS") for node in (500, 501, 502, 503, 506, 507)]
    links += [(500, 102, "KNOWS"), (510, 510, "KNOWS")]
    edges = [
        (index - 3, *link, rng.choice([{}, {"since": "1999", "by": None}]))
        for index, link in enumerate(links)
    ]
    return nodes, edges


def _make_edge_case_events(rng: Random, nodes):
    """Build events with tied timestamps and duplicate rows, skewed so that about a third belong to user 0."""
    known_interests = [
        (label, props[key])
        for _, labels, props in nodes
        for label in labels
        for key in props
        if props[key] is not None
    ]
    popular_interests = [
        ("City", "town 10"),
        ("Land", "TIER 3"),
        ("Person", "Person 100"),
        ("Person", "Hermit 511"),
    ]
    events = []
    for event_id in rng.sample(range(-50, 500), 260):
        user_id = 0 if rng.random() < 0.33 else rng.randrange(1, 26)
        event_time = START + timedelta(
            seconds=rng.choice([0, 0, 20, 59, 60, 3000, 3000, 90_000])
        )
        label, name = rng.choice(
            popular_interests if rng.random() < 0.25 else known_interests
        )
        typed_name = rng.choice(
            [name] * 6 + [name.upper(), name + " ", name[1:], "q" + name[1:], None]
        )
        action = rng.choice(["add"] * 16 + ["clear", "Add"])
        events.append(
            (
                event_id,
                user_id,
                event_time,
                action,
                rng.choice([label] * 15 + [None, "person"]),
                typed_name,
            )
        )
    return events + rng.sample(events, 20)


def _make_edge_case_requests(rng: Random):
    modes = ["Strict", "Strict", "Loose", None, "Association", "strict", "Loose ", ""]
    requests = [
        (
            request_id,
            rng.choice([0, *rng.sample(range(28), 2)]),
            START
            + timedelta(seconds=rng.choice([-1, 0, 59, 60, 3000, 100_000, 100_000])),
            modes[request_id % len(modes)],
            rng.choice([True, True, False, None]),
        )
        for request_id in range(48)
    ]
    return requests + rng.sample(requests, 5)


def node_line(node_id, labels=("Person",), props=None) -> str:
    return json.dumps(
        {"kind": "node", "id": node_id, "labels": labels, "props": props or {}}
    )


def edge_line(edge_id, src, dst, edge_type="LINK", props=None) -> str:
    return json.dumps(
        {
            "kind": "edge",
            "id": edge_id,
            "src": src,
            "dst": dst,
            "type": edge_type,
            "props": props or {},
        }
    )


def make_clique_lines(size) -> list[str]:
    nodes = [
        node_line(node, ["Person"], {"name": f"Member {node}"}) for node in range(size)
    ]
    return nodes + [
        edge_line(edge_id, *pair)
        for edge_id, pair in enumerate(combinations(range(size), 2))
    ]


def make_dump_rows(files):
    """Flatten ``{(dataset, file_name): lines}`` into ``(line_id, dataset, file_name, text)`` rows."""
    rows = [(*file_key, text) for file_key, lines in files.items() for text in lines]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _make_edge_case_dump(rng: Random, num_people: int) -> list[str | None]:
    nodes, edges = _make_edge_case_graph(Random(1), num_people)
    lines = [node_line(*node) for node in nodes] + [edge_line(*edge) for edge in edges]
    lines += [
        None,
        "",
        '{"kind":"node","id":4',
        '{"kind":"index"}',
        '{"kind":"edge","id":1}',
        '{"kind":"node","id":77}',
    ]
    lines += [
        node_line(100, ["Twin"]),
        edge_line(0, 100, 424242),
        edge_line(1, 100, 101),
        *rng.sample(lines, 5),
    ]
    rng.shuffle(lines)
    return lines


def _make_edge_case_trade_tables(rng: Random):
    nation_keys = [None, 99, *range(5), *range(5)]
    return {
        "region": [(0, "NORTH"), (1, None)],
        "nation": [(0, "A", 0), (1, "B", 0), (2, "C", 1), (3, None, 1), (4, "E", 7)],
        "customer": [
            (
                key,
                rng.choice([f"Customer {key}", None]),
                rng.choice(nation_keys),
                rng.choice(["CARS", "cars ", "", None]),
            )
            for key in range(-5, 40)
        ],
        "supplier": [
            (key, f"Supplier {key}", rng.choice(nation_keys))
            for key in (0, 1, 2, 2**63 - 1, -(2**63))
        ],
        "part": [(key, "bolt", rng.choice(["Acme", None])) for key in range(6)],
        "orders": [
            (key, rng.choice([None, 1000, *range(8)]), "O", rng.choice(["HIGH", None]))
            for key in range(15)
        ],
        "lineitem": [
            (
                rng.choice([3, 3, 3, 77, *range(6)]),
                rng.choice([None, 50, 0, 1, 2]),
                rng.choice([1, 2, None]),
            )
            for _ in range(80)
        ],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return all input tables, populated with the nulls, duplicates, ties and edge-case values their schemas allow."""
    rng = Random(seed)
    nodes, edges = _make_edge_case_graph(rng, 90)
    dumps = {
        ("bay/a b%", "v10.dump"): _make_edge_case_dump(rng, 24),
        ("bay/a b%", "v9.dump"): _make_edge_case_dump(rng, 30),
        ("007", "A.dump"): _make_edge_case_dump(rng, 12),
        ("007", "a.dump"): [node_line(1), node_line(2)],
        ("007", "z.DUMP"): [node_line(3)],
        ("ruin", "only.dump"): ["[]"],
        ("void", "notes.txt"): [node_line(1)],
    }
    return {
        "graph_nodes": nodes,
        "graph_edges": edges,
        "node_labels": list(enumerate(LABEL_LINES, 1))[::-1],
        "node_types": [
            (line_number, *line) for line_number, line in enumerate(TYPE_LINES, 1)
        ][::-1],
        "edge_types": [
            (3, "IN", None, None, None),
            (1, "type", "a", "b", "c"),
            (2, "IN", "City", "Land", "[since]"),
        ],
        "interest_events": _make_edge_case_events(rng, nodes),
        "summary_requests": _make_edge_case_requests(rng),
        "dump_lines": make_dump_rows(dumps),
        **_make_edge_case_trade_tables(rng),
    }
