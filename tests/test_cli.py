"""End-to-end CLI tests, from input directories to stored results."""

import pytest

from graphdigest import Store
from graphdigest.cli import main
from graphdigest.plans import serving
from graphdigest.sources.store import overwrite
from tests import worlds
from tests.support import collect_multiset, stated, collect_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and opens the store in the test's output directory."""

    def run_command(command, input_dir, *options):
        main([command, str(input_dir), str(tmp_path / "out"), *options])
        return Store.open(spark, tmp_path / "out")

    return run_command


@pytest.fixture(scope="module")
def cinema_folder(tmp_path_factory):
    # One synthetic user with one interest and one request.
    tables = {
        "graph_nodes": worlds.CINEMA_NODES,
        "graph_edges": worlds.CINEMA_EDGES,
        "interest_events": [(1, 7, worlds.START, "add", "Person", "eve")],
        "summary_requests": [(1, 7, worlds.START, None, None)],
    }
    return write_tables(tmp_path_factory.mktemp("cinema"), tables)


def test_new_run_replaces_all_previous_results(run, cinema_folder, capsys):
    store = run("summarize", cinema_folder)
    assert [
        store.read(name).count() for name in ("paths", "rules", "itemsets", "profiles")
    ] == [82, 229, 97, 11]

    store = run("mine", cinema_folder, "--start-support", "0.3", "--max-steps", "0")
    assert "paths" not in store and store.read("rules").count() == 22
    assert collect_tuples(
        store.read("search").select("min_support", "min_confidence")
    ) == [(0.3, 0.5)]
    assert "|0.3 " in capsys.readouterr().out


def test_serve_is_idempotent(run, cinema_folder):
    first_store = run("serve", cinema_folder)
    second_store = run("serve", cinema_folder)
    assert (
        second_store.number == first_store.number
        and second_store.read(serving.PATHS).count() == 10
    )


def test_interest_name_can_contain_colons(run, cinema_folder):
    store = run(
        "personalize",
        cinema_folder,
        "--interest",
        "Film:dawn: part 1",
        "--mode",
        "Strict",
    )
    assert store.read("personal_paths").count() == 5


def test_renders_stored_summary_without_mining_again(
    run, cinema_folder, tmp_path, monkeypatch
):
    run("summarize", cinema_folder)
    monkeypatch.setattr("graphdigest.graph.mine_graph", None)
    store = run(
        "personalize",
        cinema_folder,
        "--interest",
        "Person:Cy",
        "--mode",
        "Association",
        "--text",
    )
    assert (
        store.read("personal_paths").count() == 82
        and "Cy is linked" in store.read("personal_text").first()[0]
    )
    assert (
        "229 association rules"
        in run("present", tmp_path / "out").read("summary_text").first()[0]
    )


def test_importing_graph_drops_stale_derived_tables(spark, run, odd_folder, tmp_path):
    stale_tables = (
        "catalog",
        "rules",
        "paths",
        "personal_paths",
        serving.REPORTS,
        "interests",
    )
    Store.open(spark, tmp_path / "out").commit(
        **dict.fromkeys(stale_tables, overwrite(spark.range(1)))
    )
    assert set(run("import-tables", odd_folder).tables) == {
        "catalog",
        "graph_nodes",
        "graph_edges",
    }


def test_streaming_output_matches_batch_query(run, cinema_folder):
    streamed_rows = collect_multiset(
        run("stream", cinema_folder, "--job", "baskets").read("baskets")
    )
    assert (
        len(streamed_rows) == 6
        and collect_multiset(
            run("query", cinema_folder, "--name", "baskets").read("baskets")
        )
        == streamed_rows
    )


def test_missing_table_error_includes_table_name(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="graph_nodes"):
        run("mine", tmp_path)


def test_index_lookup_does_not_require_source_graph(
    run, cinema_folder, tmp_path, capsys
):
    run("index", cinema_folder)
    store = run(
        "look-up",
        tmp_path / "out",
        "--interest",
        "Film:dawn: part 1",
        "--mode",
        "Strict",
    )
    assert (
        store.read("personal_paths").count() == 5
        and "|Dawn: Part 1|true" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        ("mine-to-coverage", ["--coverage", "0.5"], "coverage_rules"),
        ("fold", ["--levels", "0"], "supernode_members"),
        (
            "write-texts",
            ["--writer", "string:capwords", "--callers", "1"],
            "written_texts",
        ),
        (
            "discover-tables",
            ["--table", "interest_events", "--table", "summary_requests"],
            "graph_edges",
        ),
    ],
)
def test_command_writes_output_table(run, cinema_folder, command, options, table):
    assert not run(command, cinema_folder, *options).read(table).isEmpty()


def test_archive_update_and_present_commands_run_end_to_end(spark, tmp_path, capsys):
    write_tables(
        tmp_path / "0",
        {
            "dump_lines": worlds.make_dump_rows(
                {("club", "v1.dump"): worlds.make_clique_lines(3)}
            )
        },
    )
    for step, command in enumerate(["archive", "update-datasets", "present-datasets"]):
        main(
            [
                command,
                str(tmp_path / str(step)),
                str(tmp_path / str(step + 1)),
                "--dataset",
                "club",
            ]
        )
    assert (
        Store.open(spark, tmp_path / "3/dataset=club").read("walked_hops").count() == 6
    )
    assert "|presented|" in capsys.readouterr().out
