"""Command-line interface. Each subcommand's arguments map to its job function's parameters."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tallywick.functions.draws import DEFAULT_SEED
from tallywick.jobs import table_updates
from tallywick.jobs.clustering_evaluation import evaluate_clustering_files
from tallywick.jobs.file_intake import AUDITED_KINDS, LOADERS, audit_input, load_files
from tallywick.jobs.kmeans_sweep import sweep_point_files
from tallywick.jobs.product_ranking import rank_products_in_files
from tallywick.jobs.report import Report
from tallywick.jobs.stored_queries import QUERIES, describe_queries, run_query
from tallywick.jobs.word_statistics import count_words_in_files

_PATH_HELP = "a text file, a folder or a glob"
_PARTITIONS_HELP = "least number of input partitions"

AddCommand = Callable[[str, Callable[..., Report], str], ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report. Skipped line counts are written to stderr."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    report_file = arguments.pop("report")
    report = job(create_session(), **arguments)
    if report.line_counts and report.line_counts.n_skipped:
        print(report.line_counts, file=sys.stderr)
    if report_file is None:
        for line in report.lines():
            print(line)
    else:
        report.save(report_file)


def create_session() -> SparkSession:
    """Create a session; master, resources and checkpoint directory come from ``spark-submit``."""
    settings = {
        "spark.ui.enabled": False,
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    }
    return SparkSession.builder.appName("tallywick").config(map=settings).getOrCreate()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallywick", description="Rankings, words and clusters on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., Report], summary: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--report", help="write the report to this new file instead"
        )
        command.set_defaults(job=job)
        return command

    _add_rank_products_command(add_command)
    _add_evaluate_clustering_command(add_command)
    _add_sweep_k_command(add_command)
    _add_word_statistics_command(add_command)
    _add_audit_command(add_command)
    _load(add_command)
    _add_update_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_rank_products_command(add_command: AddCommand) -> None:
    summary = "list the products rated furthest above their user's own mean"
    command = add_command("rank-products", rank_products_in_files, summary)
    command.add_argument(
        "min_partitions", metavar="K", type=_int_at_least(1), help=_PARTITIONS_HELP
    )
    command.add_argument(
        "n", metavar="T", type=_int_at_least(0), help="number of products to list"
    )
    command.add_argument("path", help=_PATH_HELP)
    _add_require_usable_option(command)


def _add_evaluate_clustering_command(add_command: AddCommand) -> None:
    summary = "score labeled points by their approximate and sampled silhouettes"
    command = add_command("evaluate-clustering", evaluate_clustering_files, summary)
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument(
        "k", type=_int_at_least(1), help="number of clusters, labeled from 0"
    )
    command.add_argument(
        "t", type=_int_at_least(1), help="expected sample size of each cluster"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_dimension_option(command)
    _add_require_usable_option(command)


def _add_sweep_k_command(add_command: AddCommand) -> None:
    summary = "fit k-means for a range of k and score each by its sampled silhouette"
    command = add_command("sweep-k", sweep_point_files, summary)
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument(
        "k_start", metavar="kstart", type=_int_at_least(1), help="least k"
    )
    command.add_argument(
        "n_values", metavar="h", type=_int_at_least(1), help="number of values of k"
    )
    command.add_argument(
        "max_iter", metavar="iter", type=_int_at_least(1), help="iteration limit"
    )
    command.add_argument(
        "sample_budget", metavar="M", type=_int_at_least(1), help="total sample size"
    )
    command.add_argument(
        "min_partitions", metavar="L", type=_int_at_least(1), help=_PARTITIONS_HELP
    )
    command.add_argument(
        "--keep-last",
        dest="drop_last",
        action="store_false",
        help="use a line's last field as a coordinate too",
    )
    command.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="also stop a fit when an iteration would save at most this share of its cost",
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_dimension_option(command)
    _add_require_usable_option(command)


def _add_word_statistics_command(add_command: AddCommand) -> None:
    summary = "count documents and distinct words, and average the words' length"
    command = add_command("word-statistics", count_words_in_files, summary)
    command.add_argument(
        "min_partitions", metavar="K", type=_int_at_least(1), help=_PARTITIONS_HELP
    )
    command.add_argument("path", help=_PATH_HELP)


def _add_audit_command(add_command: AddCommand) -> None:
    command = add_command(
        "audit", audit_input, "count each file's repeated and malformed lines"
    )
    command.add_argument("kind", choices=AUDITED_KINDS)
    command.add_argument("path", help=_PATH_HELP)
    _add_dimension_option(command)


def _load(add_command: AddCommand) -> None:
    for kind in LOADERS:
        summary = f"load files of {kind.replace('-', ' ')} into a Parquet table"
        command = add_command(f"load-{kind}", partial(load_files, kind=kind), summary)
        command.add_argument("path", help=_PATH_HELP)
        command.add_argument("table", help="a new folder for the table")
        if kind != "documents":
            command.add_argument(
                "--quarantine",
                help="a new folder for malformed lines; without it they fail",
            )
        if kind in ("labeled-points", "points"):
            _add_dimension_option(command)
        if kind == "points":
            command.add_argument(
                "--drop-last", action="store_true", help="skip the last field"
            )


def _add_update_commands(add_command: AddCommand) -> None:
    for name, job, summary in [
        (
            "merge-words",
            table_updates.merge_word_counts,
            "add new files to stored word counts",
        ),
        (
            "merge-ratings",
            table_updates.merge_latest_ratings,
            "keep each user's latest ratings",
        ),
        (
            "refresh-scores",
            table_updates.refresh_product_scores,
            "update stored product scores",
        ),
        (
            "ingest-reviews",
            table_updates.ingest_reviews,
            "append newly arrived review files",
        ),
    ]:
        command = add_command(name, job, summary)
        command.add_argument("path", help="a folder of text files")
        command.add_argument(
            "store", help="the folder that holds the tables from run to run"
        )


def _add_query_command(add_command: AddCommand) -> None:
    command = add_command(
        "query", run_query, "run a ready-made analysis of Parquet tables"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = f"queries:\n{describe_queries()}"
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.add_argument("data_dir", help="the folder that holds the tables")
    command.add_argument("table", help="a new folder for the result")


def _add_require_usable_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    command.add_argument(
        "--require-usable", action="store_true", help="fail if every line is malformed"
    )


def _add_dimension_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--dimension",
        type=_int_at_least(1),
        help="number of coordinates; by default the commonest",
    )


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer
