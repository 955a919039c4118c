"""Command-line interface for running warehouse jobs and named queries over a dataset directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException

from harvane.catalog import QUERIES
from harvane.plans.analysis.statistics import run_analysis
from harvane.plans.ingest.staging import import_export_files
from harvane.plans.maintenance import upkeep
from harvane.plans.serving.latest import (
    DEFAULT_SINCE,
    days_between,
    latest_statistics,
    compute_lower_bound,
    parse_timestamp,
)
from harvane.plans.serving.responses import result_json
from harvane.session import build_session
from harvane.sources.table import ConflictError, Table
from harvane.sources.warehouse import Warehouse
from harvane.streaming.exports import process_new_export_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (AnalysisException, ConflictError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error


def _cmd_load(args: argparse.Namespace) -> None:
    """Initialize a warehouse from a dataset's stored statistics and staged runs."""
    warehouse = _open_warehouse(args)
    warehouse.load_statistics(args.data_dir)
    warehouse.load_staging(args.data_dir)


def _cmd_import(args: argparse.Namespace) -> None:
    """Stage the runs in raw export files, and quarantine bad lines."""
    warehouse = _open_warehouse(args)
    import_export_files(warehouse, args.files)


def _cmd_analyse(args: argparse.Namespace) -> None:
    """Store the statistics of all staged runs, quarantine invalid runs, and drain staging."""
    run_analysis(_open_warehouse(args))


def _cmd_follow(args: argparse.Namespace) -> None:
    """Store the statistics of a folder's new export files directly, without staging them."""
    process_new_export_files(_open_warehouse(args), args.folder)


def _cmd_latest(args: argparse.Namespace) -> None:
    """Print a testcase's latest statistics as a JSON array, newest first."""
    table = _open_warehouse(args).statistics
    if not table.exists():
        raise FileNotFoundError(f"No statistics table at {table.path}")
    days = days_between(compute_lower_bound(args.as_of, args.since), args.as_of)
    latest_df = latest_statistics(
        table.read(days), args.testcase, args.as_of, args.since
    )
    print(end="[")
    for index, (row_json,) in enumerate(
        latest_df.select(result_json()).toLocalIterator()
    ):
        print("," if index else "", row_json, sep="", end="")
    print("]")


def _cmd_expire(args: argparse.Namespace) -> None:
    """Archive the daily partitions that are older than the lookup window."""
    print(
        f"Archived {len(upkeep.archive_expired_days(_open_warehouse(args), args.as_of))} days"
    )


def _cmd_rebucket(args: argparse.Namespace) -> None:
    """Repartition the stored rows by the UTC day of their run."""
    print(
        f"Rewrote {len(upkeep.rebucket_by_utc_day(_open_warehouse(args).statistics))} days"
    )


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact the small files that appends have left in a table."""
    Table.open(build_session(args.master), args.table).compact()


def _cmd_retired(args: argparse.Namespace) -> None:
    """List the folders that a table no longer uses, for a retention job to remove."""
    for folder in Table.open(build_session(args.master), args.table).retired_folders():
        print(folder)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a named query over a dataset folder."""
    query = QUERIES[args.name]
    option_names = ("out_dir", "as_of", "split_at", "since", "testcase_id")
    options = {
        name: getattr(args, name)
        for name in option_names
        if getattr(args, name) is not None
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} does not take --{unsupported[0].replace('_', '-')}"
        )
    result_df = query(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse)


def _parse_instant_arg(text: str) -> datetime:
    try:
        return parse_timestamp(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"'{text}' is not a time like '2016-01-02 03:04:05+0600'"
        ) from error


def _validate_bound_arg(text: str) -> str:
    _parse_instant_arg(text)
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "harvane", description="Analytics for website monitoring."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    as_of_kwargs = {
        "type": _parse_instant_arg,
        "default": datetime.now(timezone.utc),
        "help": "default: now",
    }
    add_command("load", _cmd_load, "warehouse", "data_dir")
    add_command("import", _cmd_import, "warehouse", "files")
    add_command("analyse", _cmd_analyse, "warehouse")
    add_command("follow", _cmd_follow, "warehouse", "folder")
    latest_parser = add_command("latest", _cmd_latest, "warehouse", "testcase")
    latest_parser.add_argument(
        "--since",
        type=_validate_bound_arg,
        default=DEFAULT_SINCE,
        help="oldest run wanted",
    )
    latest_parser.add_argument("--as-of", **as_of_kwargs)
    add_command("expire", _cmd_expire, "warehouse").add_argument(
        "--as-of", **as_of_kwargs
    )
    add_command("rebucket", _cmd_rebucket, "warehouse")
    add_command("compact", _cmd_compact, "table")
    add_command("retired", _cmd_retired, "table")
    add_command("list", _cmd_list)

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="new folder for the whole result; default: show a preview"
    )
    query_parser.add_argument(
        "--out-dir", help="where a job keeps its tables and checkpoints"
    )
    query_parser.add_argument(
        "--as-of", type=_parse_instant_arg, help='the query\'s "now"'
    )
    query_parser.add_argument(
        "--split-at", type=_parse_instant_arg, help="where a model's training data ends"
    )
    query_parser.add_argument(
        "--since", type=_validate_bound_arg, help="oldest run wanted"
    )
    query_parser.add_argument("--testcase-id", help="the testcase to look up")
    return parser
