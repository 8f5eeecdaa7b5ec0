"""Command-line interface. Every command reads from an input directory and writes to an output directory."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.graph import StoredGraph
from graphdigest.operators.dependencies import MIN_SHARE
from graphdigest.operators.requests import WANTS_TEXT, distinct_requests
from graphdigest.operators.supernodes import LEVELS
from graphdigest.plans.catalogs import export_catalogs, store_catalog
from graphdigest.plans.datasets import summarize_datasets
from graphdigest.plans.discovery import INCLUSIONS, import_tables
from graphdigest.plans.exporting import export_graph
from graphdigest.plans.general import (
    COVERAGE_SEARCH,
    SUPERNODES,
    export_subgraph,
    coarsen_summary,
    store_coverage,
    store_mining,
    store_summary,
)
from graphdigest.plans.indexing import build_index, indexed_summary, look_up_name
from graphdigest.plans.loading import (
    QUARANTINE,
    load_datasets,
    quarantine_dumps,
    replay_snapshots,
)
from graphdigest.plans.personalized import (
    seed_requests,
    summarize_interests,
    build_interests_text,
)
from graphdigest.plans.presenting import TEXT, present_datasets, present_summary
from graphdigest.plans.registration import register_interests
from graphdigest.plans.serving import REPORTS, serve_requests
from graphdigest.plans.trade import trade_graph
from graphdigest.plans.updating import update_summaries
from graphdigest.plans.writing import (
    GenerationLimits,
    summary_prompts,
    write_summary_texts,
)
from graphdigest.queries import find_queries
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.session import build_session
from graphdigest.settings import DEFAULT_MODE, DegreeBand, MiningSettings, Mode
from graphdigest.sources.archive import SnapshotArchive
from graphdigest.sources.dump_files import build_dump_lookup
from graphdigest.sources.graph_index import GraphIndex
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import CATALOG, EDGES, NODES, Tables, reset_graph
from graphdigest.streaming.batches import run_available_now
from graphdigest.streaming.dumps import ingest_dumps
from graphdigest.streaming.edges import refresh_rules, track_baskets
from graphdigest.streaming.interests import (
    answer_interests,
    count_trends,
    track_profiles,
)
from graphdigest.streaming.requests import answer_requests

REPORT_ROWS = 100

_THRESHOLDS = {
    "start_support": "support at which the search starts",
    "support_divisor": "what each step divides the support by",
    "max_steps": "most times that the support is divided",
    "min_confidence": "least confidence of a rule",
    "coverage": "share of all nodes that the rules should mention",
}


def _add_mining_options(parser: ArgumentParser) -> None:
    defaults = MiningSettings()
    options = [
        (name, getattr(defaults, name), help_text)
        for name, help_text in _THRESHOLDS.items()
    ]
    options.append(
        (
            "min_neighbors",
            defaults.band.lowest,
            "fewest neighbours of a node that owns a basket",
        )
    )
    options.append(
        (
            "max_neighbors",
            defaults.band.highest,
            "most neighbours of a node that owns a basket",
        )
    )
    for name, default, help_text in options:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )


def _add_dataset_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dataset",
        action="append",
        dest="datasets",
        help="only this dataset; may be repeated",
    )


def _parse_label_and_name(text: str) -> tuple[str, str]:
    label, separator, name = text.partition(":")
    if not separator:
        raise ArgumentTypeError(f"expected LABEL:NAME, got {text!r}")
    return label, name


def _add_interest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interest",
        action="append",
        default=[],
        type=_parse_label_and_name,
        metavar="LABEL:NAME",
    )
    parser.add_argument("--mode", type=Mode, choices=list(Mode), default=DEFAULT_MODE)


def _add_text_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--text",
        action="store_true",
        help="also store and print a text about the summary",
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        action="append",
        dest="tables",
        help="only this table; may be repeated",
    )
    parser.add_argument(
        "--min-share",
        type=float,
        default=MIN_SHARE,
        help="share of a column that a key must hold",
    )


def _add_level_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--levels",
        type=int,
        default=LEVELS,
        help="how often the groups by kind are refined",
    )


def _add_writer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--writer", required=True, type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )
    parser.add_argument("--callers", type=int, help="most calls at the same time")


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dataset", required=True, help="subfolder of the output folder"
    )
    parser.add_argument(
        "--dump", required=True, help="name of the new dump, such as v1.dump"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--job",
        required=True,
        choices="dumps answers profiles trends requests baskets rules".split(),
    )
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute"; otherwise catch up and stop',
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument("--name", required=True, choices=sorted(find_queries()))


def _build_mining_settings(args: Namespace) -> MiningSettings:
    thresholds = {name: getattr(args, name) for name in _THRESHOLDS}
    return MiningSettings(
        **thresholds, band=DegreeBand(args.min_neighbors, args.max_neighbors)
    )


def _open_graph(spark: SparkSession, args: Namespace) -> StoredGraph:
    return StoredGraph(
        spark, args.input, _build_mining_settings(args), results=args.output
    )


def _parse_interests(args: Namespace) -> dict[str, list[str]]:
    interests: dict[str, list[str]] = {}
    for label, name in args.interest:
        interests.setdefault(label, []).append(name)
    return interests


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive new and modified dumps as typed snapshots, which any command that reads dumps accepts as input."""
    archive = SnapshotArchive.open(spark, args.output).updated(
        Tables(spark, args.input).dumps, args.datasets
    )
    return build_dump_lookup(spark, archive.latest(args.datasets)).selectExpr(
        "dataset", "file_name AS latest_snapshot"
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the latest dump of each dataset, overwriting its stored graph."""
    return load_datasets(Tables(spark, args.input).dumps, args.output, args.datasets)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay all dumps of each dataset in order."""
    return replay_snapshots(Tables(spark, args.input).dumps, args.output, args.datasets)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate all dumps and quarantine the lines that cannot be loaded."""
    store = quarantine_dumps(
        Tables(spark, args.input).dumps, args.output, args.datasets
    )
    return store.read(QUARANTINE).groupBy("dataset", "file_name", "reason").count()


def _summarize_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, mine and summarize every dataset."""
    return summarize_datasets(
        Tables(spark, args.input).dumps,
        args.output,
        args.datasets,
        _build_mining_settings(args),
    )


def _update_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update each dataset's summary from newer dumps, applying only path inserts and deletes."""
    changes = update_summaries(
        Tables(spark, args.input).dumps,
        args.output,
        args.datasets,
        _build_mining_settings(args),
    )
    return changes.groupBy("dataset", "file_name", "change_type").count()


def _render_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render the dataset summaries in the input directory as diagrams and text."""
    return present_datasets(spark, args.input, args.output, args.datasets).report


def _discover_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import arbitrary Parquet tables as a graph by inferring their primary and foreign keys."""
    store = import_tables(
        Tables(spark, args.input).as_found(args.tables), args.output, args.min_share
    )
    return store.read(INCLUSIONS).where("is_foreign_key")


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import relational customer, supplier and order tables as a graph."""
    graph = trade_graph(Tables(spark, args.input))
    store = reset_graph(Store.open(spark, args.output))
    store.commit(**{NODES: overwrite(graph.nodes()), EDGES: overwrite(graph.edges())})


def _load_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load catalog files as the catalog of the graph in the output directory."""
    return store_catalog(Tables(spark, args.input), args.output).read(CATALOG)


def _discover_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer and write the three catalog files for a graph that has none."""
    tables = Tables(spark, args.input)
    return export_catalogs(tables.nodes, tables.edges, args.output)


def _export_dataset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a graph and its catalog as a new dump of a dataset."""
    report = export_graph(
        StoredGraph(spark, args.input), args.output, args.dataset, args.dump
    )
    return report.groupBy("kind", "status").count()


def _mine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mine association rules from a graph with a tuned support threshold."""
    return store_mining(_open_graph(spark, args), args.output).read("search")


def _mine_to_coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mine association rules at the exact maximum support threshold that meets the coverage target."""
    return store_coverage(_open_graph(spark, args), args.output).read(COVERAGE_SEARCH)


def _summarize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the general summary of a graph along with its underlying rules and profiles."""
    return store_summary(_open_graph(spark, args), args.output).read("search")


def _render_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render the summary in the input directory as a diagram and text, without mining or reading the graph."""
    return present_summary(spark, args.input, args.output).read(TEXT)


def _coarsen_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Coarsen the general summary by grouping similar nodes into supernodes at several levels of granularity."""
    supernodes = coarsen_summary(
        _open_graph(spark, args), args.output, args.levels
    ).read(SUPERNODES)
    return (
        supernodes.groupBy("level").agg(F.expr("count(*) AS groups")).orderBy("level")
    )


def _generate_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate the texts missing from the output directory using a custom function, such as an LLM client."""
    graph = _open_graph(spark, args)
    requests = seed_requests(
        graph,
        graph.tables.events,
        distinct_requests(graph.tables.requests).where(WANTS_TEXT),
    )
    texts = write_summary_texts(
        summary_prompts(graph, requests),
        args.writer,
        args.output,
        GenerationLimits(args.callers),
    )
    return texts.groupBy("status").count()


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Index a graph for point lookups. Requests using the same output directory then read only their neighborhood."""
    build_index(StoredGraph(spark, args.input), args.output)


def _look_up(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Look up interests in the input directory's index and write their strict or loose paths to personal_paths."""
    index = GraphIndex.open(spark, args.input)
    paths = indexed_summary(index, _parse_interests(args), args.mode)
    Store.open(spark, args.output).without("personal_text").commit(
        personal_paths=overwrite(paths)
    )
    results = [
        look_up_name(index, *pair).withColumn("interest", F.lit(":".join(pair)))
        for pair in args.interest
    ]
    return union_all(*results) if results else None


def _export_summary(spark: SparkSession, args: Namespace) -> None:
    """Export the general summary as a standalone graph."""
    export_subgraph(_open_graph(spark, args), args.output)


def _personalize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the summary for one set of interests to personal_paths, and optionally its text to personal_text."""
    graph = _open_graph(spark, args)
    interests = _parse_interests(args)
    writes = {
        "personal_paths": overwrite(summarize_interests(graph, interests, args.mode))
    }
    if args.text:
        writes["personal_text"] = overwrite(
            build_interests_text(graph, interests, args.mode)
        )
    store = Store.open(spark, args.output).without("personal_text").commit(**writes)
    return store.read("personal_text" if args.text else "personal_paths")


def _register_interests(spark: SparkSession, args: Namespace) -> None:
    """Validate interest events against the graph and merge them into the stored profiles."""
    graph = StoredGraph(spark, args.input)
    register_interests(graph, graph.tables.events, Store.open(spark, args.output))


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and write summaries for all pending requests."""
    graph = _open_graph(spark, args)
    store = serve_requests(
        graph,
        graph.tables.events,
        graph.tables.requests,
        Store.open(spark, args.output),
    )
    return store.read(REPORTS).groupBy("status").count()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in the input directory."""
    tables = Tables(spark, args.input)
    open_graph = partial(_open_graph, spark, args)
    read_stream = partial(tables.stream, files_per_batch=args.files_per_batch)
    writer = {
        "dumps": lambda: ingest_dumps(read_stream("dump_lines"), args.output),
        "answers": lambda: answer_interests(
            open_graph(), read_stream("interest_events"), args.output
        ),
        "profiles": lambda: track_profiles(
            open_graph(), read_stream("interest_events"), args.output
        ),
        "trends": lambda: count_trends(
            open_graph(), read_stream("interest_events"), args.output
        ),
        "requests": lambda: answer_requests(
            open_graph(), tables.events, read_stream("summary_requests"), args.output
        ),
        "baskets": lambda: track_baskets(
            read_stream(EDGES), args.output, _build_mining_settings(args).band
        ),
        "rules": lambda: refresh_rules(
            tables.nodes, read_stream(EDGES), args.output, _build_mining_settings(args)
        ),
    }[args.job]()
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query and write the result to a table of the same name."""
    result = find_queries()[args.name](spark, args.input)
    return (
        Store.open(spark, args.output)
        .commit(**{args.name: overwrite(result)})
        .read(args.name)
    )


_COMMANDS: dict[str, tuple[Callable, ...]] = {
    "archive": (_archive, _add_dataset_options),
    "load": (_load, _add_dataset_options),
    "replay": (_replay, _add_dataset_options),
    "validate": (_validate, _add_dataset_options),
    "summarize-datasets": (
        _summarize_datasets,
        _add_dataset_options,
        _add_mining_options,
    ),
    "update-datasets": (_update_datasets, _add_dataset_options, _add_mining_options),
    "present-datasets": (_render_datasets, _add_dataset_options),
    "discover-tables": (_discover_tables, _add_table_options),
    "import-tables": (_import_tables,),
    "load-catalog": (_load_catalog,),
    "discover-catalog": (_discover_catalog,),
    "mine": (_mine, _add_mining_options),
    "mine-to-coverage": (_mine_to_coverage, _add_mining_options),
    "summarize": (_summarize, _add_mining_options),
    "present": (_render_summary,),
    "fold": (_coarsen_summary, _add_level_options, _add_mining_options),
    "write-texts": (_generate_texts, _add_writer_options, _add_mining_options),
    "export-dataset": (_export_dataset, _add_export_options),
    "export-summary": (_export_summary, _add_mining_options),
    "index": (_build_index,),
    "look-up": (_look_up, _add_interest_options),
    "personalize": (
        _personalize,
        _add_interest_options,
        _add_text_options,
        _add_mining_options,
    ),
    "register-interests": (_register_interests,),
    "serve": (_serve, _add_mining_options),
    "stream": (_stream, _add_stream_options, _add_mining_options),
    "query": (_query, _add_query_options),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="graphdigest",
        description="Condense large property graphs into short summaries.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="folder of input tables")
        subparser.add_argument("output", help="folder for the results")
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its report, if it returns one."""
    args = _build_parser().parse_args(argv)
    report = args.run(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        report.show(REPORT_ROWS, truncate=False)
