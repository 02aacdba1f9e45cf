"""Command-line interface. Run with ``python -m swayrank <command>`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from swayrank.graph import Graph
from swayrank.jobs.ingest import convert_dumps, load_edge_files
from swayrank.jobs.publish import export_graph, publish_ranks
from swayrank.jobs.rank_files import compare_edge_files, load_graph, rank_edge_files
from swayrank.jobs.reconcile import reconcile_edge_files
from swayrank.jobs.resumable import ResumableRanking
from swayrank.operators.leaderboards import top_per_iteration
from swayrank.operators.pagerank import PROFILES, RankSettings
from swayrank.plans.workspace import scratch_scope
from swayrank.queries.catalog import all_queries
from swayrank.sources.edge_files import read_lines, stream_lines
from swayrank.sources.event_files import stream_events
from swayrank.sources.stored_tables import publish_table
from swayrank.streaming.edge_files import EdgeFileIngest
from swayrank.streaming.live_graph import LiveDegrees, LiveGraphJob, RankRefresh
from swayrank.streaming.monitors import (
    FollowBacks,
    FollowBursts,
    HourlyChanges,
    TrendingAccounts,
)

STREAM_JOBS = {
    "edge-files": EdgeFileIngest,
    "degrees": LiveDegrees,
    "ranks": RankRefresh,
    "hourly": HourlyChanges,
    "trending": TrendingAccounts,
    "bursts": FollowBursts,
    "follow-backs": FollowBacks,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("swayrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"swayrank {args.command}").getOrCreate()
    with scratch_scope(spark):
        args.run(spark, args)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments before starting a Spark session."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "profile" in args:
        try:
            args.settings = _settings(args)
        except ValueError as error:
            parser.error(str(error))
    if (
        "seed" in args
        and args.seed
        and not issubclass(STREAM_JOBS[args.job], LiveGraphJob)
    ):
        parser.error(f"the {args.job} job takes no --seed")
    return args


def _run_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank edge list files and print the best nodes."""
    ranking = rank_edge_files(
        spark,
        args.input,
        args.settings,
        output=args.output,
        k=args.top,
        strict=args.strict,
        debug=args.debug,
    )
    if args.debug:
        top_nodes = top_per_iteration(ranking.result.history, args.top)
        for row in top_nodes.orderBy("iteration", "position").collect():
            print(f"iteration {row.iteration}:", row.node, row.rank)
    for node, rank in ranking.best():
        print(node, rank)


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the best nodes of edge list files with and without backlinks."""
    top_nodes = compare_edge_files(
        spark,
        args.input,
        args.settings,
        output=args.output,
        k=args.top,
        strict=args.strict,
    )
    for row in top_nodes.orderBy("variant", "position").collect():
        print(row.variant, row.node, row.rank)


def _run_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the nodes, edges, sinks, backlinks and bad lines of edge list files."""
    _, counts = load_graph(spark, args.input, strict=args.strict)
    for name, count in counts.items():
        print(name, count)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store edge list files as a typed table and set their bad lines aside."""
    load_edge_files(spark, args.input, args.output, strict=args.strict)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite edge dumps with tabs, commas or headers as files that load strictly."""
    print(convert_dumps(read_lines(spark, args.input), args.output).folder)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check edge list files against a Parquet table and write the edges to add and to remove."""
    stored_graph = Graph.from_table(
        spark.read.parquet(args.table), args.src, args.dst, strict=False
    )
    reconcile_edge_files(stored_graph, args.input, args.output, strict=args.strict)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the graph of edge list files at each stage of its preparation."""
    graph, _ = load_graph(spark, args.input, strict=args.strict)
    export_graph(graph, args.output)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank two columns of a Parquet table and publish all ranks as a table and as text."""
    table = spark.read.parquet(args.input)
    publish_ranks(
        table,
        args.output,
        args.settings,
        src=args.src,
        dst=args.dst,
        strict=args.strict,
    )


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank two columns of a Parquet table, continuing from the last stored iteration."""
    graph = Graph.from_table(
        spark.read.parquet(args.input), args.src, args.dst, strict=args.strict
    )
    print(
        "iterations",
        ResumableRanking(graph, args.output, args.settings).run().iterations,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from the files that land in a folder."""
    job = STREAM_JOBS[args.job](spark, args.output)
    if args.seed:
        job.seed(Graph.from_table(spark.read.parquet(args.seed), strict=False))
    read_stream = stream_lines if isinstance(job, EdgeFileIngest) else stream_events
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        read_stream(spark, args.input, args.files_per_batch), **trigger
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder and show or publish its result."""
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swayrank", description="Rank follower graphs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *option_groups, needs_output: bool | None = True):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input", help="the file or folder to read")
        if needs_output is not None:
            command.add_argument(
                "--output", required=needs_output, help="the folder to write to"
            )
        for add_options in option_groups:
            add_options(command)
        return command

    rank_parser = add_command(
        "rank",
        _run_rank,
        _add_ranking_options,
        _add_top_option,
        _add_strict_option,
        needs_output=False,
    )
    rank_parser.add_argument(
        "--debug",
        action="store_true",
        help="print the best nodes of every iteration, and write all its ranks to --output",
    )
    compare_parser = add_command(
        "compare",
        _run_compare,
        _add_ranking_options,
        _add_top_option,
        _add_strict_option,
        needs_output=False,
    )
    compare_parser.set_defaults(profile="multigraph")
    add_command("stats", _run_stats, _add_strict_option, needs_output=None)
    add_command("load", _run_load, _add_strict_option)
    add_command("convert", _run_convert)
    reconcile_parser = add_command(
        "reconcile", _run_reconcile, _add_column_options, _add_strict_option
    )
    reconcile_parser.add_argument("table", help="the stored edges")
    add_command("export", _run_export, _add_strict_option)
    add_command(
        "publish",
        _run_publish,
        _add_ranking_options,
        _add_column_options,
        _add_strict_option,
    )
    add_command(
        "resume",
        _run_resume,
        _add_ranking_options,
        _add_column_options,
        _add_strict_option,
    )
    add_command("stream", _run_stream, _add_stream_options)
    query_parser = add_command("query", _run_query, needs_output=False)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def _add_ranking_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "tolerance",
        nargs="?",
        type=float,
        help="stop once no rank changes by this much (0.001; 30 for multigraph and leaky)",
    )
    command.add_argument(
        "max_iterations", nargs="?", type=int, help="stop after this many (25)"
    )
    command.add_argument(
        "--profile", choices=PROFILES, default="simple", help="(%(default)s)"
    )
    command.add_argument(
        "--reset", type=float, help="the share of rank that is not earned (0.15)"
    )


def _add_top_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--top", type=int, default=10, help="how many nodes to report (10)"
    )


def _add_strict_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on a bad line or a null end"
    )


def _add_column_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--src", default="src", help="the column of the follower")
    command.add_argument(
        "--dst", default="dst", help="the column of the account followed"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--seed", help="a Parquet table of the edges before the first event"
    )
    command.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )


def _settings(args: argparse.Namespace) -> RankSettings:
    def get_overrides(*names: str) -> dict:
        return {
            name: getattr(args, name)
            for name in names
            if getattr(args, name) is not None
        }

    profile = PROFILES[args.profile]
    stop_criteria = replace(
        profile.stop, **get_overrides("tolerance", "max_iterations")
    )
    return replace(profile, stop=stop_criteria, **get_overrides("reset"))
