"""Weather and air-quality feeds on Spark. Each command is a single scheduler task and is safe to retry."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from skyledger.cli import commands
from skyledger.jobs.catalog import discover_jobs
from skyledger.sources.api import PAST_DAYS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[commands.Options], None],
        needs_warehouse: bool = True,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--database",
            required=needs_warehouse,
            help="the warehouse's name in the catalog",
        )
        subparser.add_argument(
            "--location", required=needs_warehouse, help="the warehouse's folder"
        )
        subparser.add_argument(
            "--lake-format",
            default="parquet",
            help="parquet, or delta with its connector",
        )
        subparser.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="brokers to use in place of the topic tables",
        )
        subparser.set_defaults(partitions=None)
        return subparser.add_argument

    def add_fetch_command(
        name: str, handler: Callable[[commands.Options], None]
    ) -> Callable:
        add_argument = add_command(name, handler)
        add_argument("feed")
        add_argument(
            "--data",
            required=True,
            help="the folder with the table cities, and feed_fields for an added feed",
        )
        add_argument(
            "--endpoint", required=True, help="the API's address for this feed"
        )
        add_argument(
            "--at",
            required=True,
            type=datetime.fromisoformat,
            help="the scheduled time, which names the run",
        )
        add_argument(
            "--past-days", type=int, default=PAST_DAYS, help="raise this to backfill"
        )
        add_argument(
            "--parser",
            metavar="MODULE:NAME",
            help="a registered parser, and the module that registers it",
        )
        add_argument(
            "--partitions",
            type=int,
            help="keep each city in one of this many partitions of the topic table",
        )
        return add_argument

    subparsers.add_parser("list", help=commands.list_jobs.__doc__).set_defaults(
        command=commands.list_jobs
    )

    add_argument = add_command("job", commands.run_job, needs_warehouse=False)
    add_argument("name", choices=discover_jobs(), metavar="name")
    add_argument("parameters", nargs="*", metavar="parameter=value")
    add_argument(
        "--data",
        required=True,
        help="the folder of the input tables; with a warehouse, of cities and feed_fields",
    )
    add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )

    add_argument = add_fetch_command("run", commands.run_feed)
    add_argument(
        "--strict",
        action="store_true",
        help="fail if a request has failed or a message is not loaded",
    )

    add_fetch_command("publish", commands.publish_feed)

    add_argument = add_command("load", commands.load_feeds)
    add_argument("feeds", nargs="+", metavar="feed")
    add_argument(
        "--deadline",
        type=float,
        metavar="SECONDS",
        help="hold what came later than this after its run's start",
    )

    add_argument = add_command("catch-up", commands.catch_up)
    add_argument("feed")
    add_argument(
        "--time-limit",
        type=float,
        metavar="SECONDS",
        help="start no further batch after this time",
    )

    add_argument = add_command("status", commands.show_status)
    add_argument("--data", required=True, help="the folder with the table cities")
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time from which a city counts as stale; now by default",
    )

    add_argument = add_command("stream", commands.run_stream)
    add_argument("target", choices=["stores", *commands.VIEWS])
    add_argument("feeds", nargs="+", metavar="feed")
    add_argument(
        "--checkpoint",
        required=True,
        help="a lasting folder for this stream's progress",
    )
    add_argument(
        "--every",
        help='such as "1 minute"; without it the stream stops once it has caught up',
    )

    add_argument = add_command("charts", commands.rebuild_charts)
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the KPI cards; now by default",
    )
    add_argument("--since", type=datetime.fromisoformat, help="where the trends start")

    add_argument = add_command("retention", commands.drop_old_months)
    add_argument("feed")
    add_argument("--cutoff", required=True, type=date.fromisoformat)
    add_argument(
        "--apply",
        action="store_true",
        help="drop the months; without this they are only listed",
    )

    add_argument = add_command("compact", commands.compact_lake)
    add_argument("feed")

    add_argument = add_command("archive", commands.archive_lake)
    add_argument("feed")
    add_argument("--cutoff", required=True, type=datetime.fromisoformat)

    add_argument = add_command("replay", commands.repair_lake)
    add_argument("feed")

    add_argument = add_command("restore", commands.repair_analytic_table)
    add_argument("feed")
    add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="leave earlier events alone, such as expired months",
    )

    add_argument = add_command("rollback", commands.roll_back_runs)
    add_argument("feed")
    add_argument(
        "run_ids",
        nargs="*",
        metavar="run_id",
        help="by default the logged runs that are short or doubled",
    )
    add_argument(
        "--apply",
        action="store_true",
        help="remove their rows; without this the runs are only listed",
    )

    add_argument = add_command("superseded", commands.list_superseded)
    add_argument("--output", required=True, help="a new folder for the list, as CSV")
    return parser
