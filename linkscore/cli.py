"""Score, rank and evaluate the unlinked pairs of collaboration graphs."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkscore.evaluation.holdout import DEFAULT_CORE, CoreRule
from linkscore.jobs import many_graphs, single_graph
from linkscore.jobs.scorers import DEFAULT_SCORER, SCORERS, Scorer
from linkscore.jobs.snapshots import DEFAULT_SPLIT, write_snapshots
from linkscore.plans.workspace import generate_folder_path
from linkscore.queries import get_query_catalog
from linkscore.session import build_session
from linkscore.sources.datasets import (
    ALL_KINDS,
    NEW,
    OLD,
    VERTICES,
    DatasetLines,
    Datasets,
    build_input_pattern,
)
from linkscore.sources.tables import SCHEMAS
from linkscore.sources.text import (
    SAVE_MODES,
    MalformedLineError,
    validate_output_excludes_inputs,
)

Arguments = argparse.Namespace

# Single-graph input options: (flag, short alias, help text).
_FILES = {
    "vertices": ("--vertices", "--vert", "vertex file, with lines id<TAB>name"),
    "old_edges": ("--old-edges", "--eold", "earlier edge file, with lines src<TAB>dst"),
    "new_edges": ("--new-edges", "--enew", "later edge file"),
    "ranking": ("--ranking", "--rank", "ranking folder, with lines ((src,dst),score)"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name:34} {query.summary}")
        return 0
    files_provided = [bool(getattr(args, name)) for name in args.files]
    if args.files and (
        any(files_provided) if args.datasets else not all(files_provided)
    ):
        parser.error(
            f"give either --datasets or {', '.join(_FILES[n][0] for n in args.files)}"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkscore").setLevel(logging.INFO)
    try:
        return (
            args.run(
                spark or build_session(f"linkscore {args.command}", args.local), args
            )
            or 0
        )
    except (
        MalformedLineError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _run_rank(spark: SparkSession, args: Arguments) -> None:
    """Score the unlinked pairs and write them as a ranking folder."""
    if args.datasets:
        datasets = _load_datasets(spark, args, VERTICES, OLD)
        many_graphs.rank_datasets(datasets, args.output, _build_scorer(args), args.mode)
    else:
        single_graph.rank_files(
            spark, *_get_input_paths(args), args.output, _build_scorer(args), args.mode
        )


def _run_evaluate(spark: SparkSession, args: Arguments) -> None:
    """Measure how many top-ranked core pairs became collaborations."""
    if args.datasets:
        datasets = _load_datasets(spark, args, *ALL_KINDS)
        _write_result(
            many_graphs.evaluate_datasets(datasets, _build_core_rule(args)), args.save
        )
    else:
        print(
            single_graph.evaluate_files(
                spark, *_get_input_paths(args), _build_core_rule(args)
            )
        )


def _run_rank_and_evaluate(spark: SparkSession, args: Arguments) -> None:
    """Write a ranking folder, then evaluate it."""
    options = (args.output, _build_scorer(args), _build_core_rule(args), args.mode)
    if args.datasets:
        datasets = _load_datasets(spark, args, VERTICES, OLD, NEW)
        _write_result(
            many_graphs.rank_and_evaluate_datasets(datasets, *options), args.save
        )
    else:
        print(
            single_graph.rank_and_evaluate_files(
                spark, *_get_input_paths(args), *options
            )
        )


def _run_leaderboard(spark: SparkSession, args: Arguments) -> None:
    """Compare the deterministic scorers on every dataset."""
    datasets = _load_datasets(spark, args, VERTICES, OLD, NEW)
    _write_result(
        many_graphs.leaderboard(datasets, rule=_build_core_rule(args)), args.save
    )


def _run_validate(spark: SparkSession, args: Arguments) -> int:
    """List the malformed lines of all datasets; the exit status is 1 if there are any."""
    malformed = DatasetLines.from_folders(spark, args.datasets).malformed()
    _write_result(malformed, args.save)
    return 0 if malformed.isEmpty() else 1


def _run_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Turn a table of papers into old and new edge files."""
    papers = spark.read.schema(SCHEMAS["papers"]).parquet(args.papers)
    write_snapshots(papers, args.output, args.split, args.mode)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    query = get_query_catalog()[args.name]
    options = {"output": args.output} if query.writes_files else {}
    _write_result(query.run(spark, args.data, **options), args.save)


def _get_input_paths(args: Arguments) -> list[str]:
    return [getattr(args, name) for name in args.files]


def _load_datasets(spark: SparkSession, args: Arguments, *kinds: str) -> Datasets:
    """Load the valid datasets. Commands with an output folder report rejected datasets there."""
    datasets = DatasetLines.from_folders(spark, args.datasets, kinds).accept()
    if "output" in args:
        validate_output_excludes_inputs(
            spark,
            args.output,
            *(build_input_pattern(args.datasets, kind) for kind in kinds),
        )
    elif datasets.rejections:
        datasets.report_rejected(generate_folder_path(spark, "rejections"))
    return datasets


def _build_scorer(args: Arguments) -> Scorer:
    return Scorer(args.scorer, args.seed, not args.skip_zeros)


def _build_core_rule(args: Arguments) -> CoreRule:
    return CoreRule(args.min_old_ends, args.min_new_ends)


def _write_result(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkscore", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, files=())
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    scoring_options = (_add_output_options, _add_scorer_options)
    evaluation_options = (_add_core_options, _add_save_option)
    _add_file_options(
        add_command("rank", _run_rank, *scoring_options), "vertices", "old_edges"
    )
    _add_file_options(
        add_command("evaluate", _run_evaluate, *evaluation_options), *_FILES
    )
    rank_eval_parser = add_command(
        "rank-and-evaluate",
        _run_rank_and_evaluate,
        *scoring_options,
        *evaluation_options,
    )
    _add_file_options(rank_eval_parser, "vertices", "old_edges", "new_edges")
    add_command(
        "leaderboard", _run_leaderboard, _add_datasets_option, *evaluation_options
    )
    add_command("validate", _run_validate, _add_datasets_option, _add_save_option)

    snapshots_parser = add_command("snapshots", _run_snapshots, _add_output_options)
    snapshots_parser.add_argument(
        "--papers", required=True, help="Parquet table of papers"
    )
    snapshots_parser.add_argument(
        "--split",
        type=_parse_timestamp,
        default=DEFAULT_SPLIT,
        help="first instant of the new snapshot",
    )

    query_parser = add_command("query", _run_query, _add_save_option)
    query_parser.add_argument(
        "name", choices=get_query_catalog(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the files or tables that the query keeps"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_file_options(parser: argparse.ArgumentParser, *files: str) -> None:
    parser.set_defaults(files=files)
    for name in files:
        *flags, description = _FILES[name]
        parser.add_argument(*flags, help=description)
    _add_datasets_option(parser, required=False)


def _add_datasets_option(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument(
        "--datasets", required=required, help="folder with one subfolder per graph"
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write")
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="overwrite",
        help="what to do about earlier output (default: %(default)s)",
    )


def _add_scorer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--scorer", choices=SCORERS, default=DEFAULT_SCORER.name)
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SCORER.seed, help="for random orders"
    )
    parser.add_argument(
        "--skip-zeros",
        action="store_true",
        help="leave out pairs that share no neighbour",
    )


def _add_core_options(parser: argparse.ArgumentParser) -> None:
    for snapshot, default in (
        ("old", DEFAULT_CORE.old_ends),
        ("new", DEFAULT_CORE.new_ends),
    ):
        description = (
            f"{snapshot} edge ends that a core vertex needs (default: {default})"
        )
        parser.add_argument(
            f"--min-{snapshot}-ends", type=int, default=default, help=description
        )


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of printing"
    )
