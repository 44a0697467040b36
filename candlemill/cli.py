"""The command line, for a scheduler to call.

A job prints its counts as one line of JSON, and exits with status 1 if it fails.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import all_queries
from candlemill.errors import EtlError
from candlemill.frames import create_local_dataframe
from candlemill.functions.dates import today_in
from candlemill.plans import (
    compaction,
    corrections,
    daily,
    gaps,
    indicators,
    snapshots,
    staged,
)
from candlemill.plans.archive import land_snapshot
from candlemill.plans.load import History
from candlemill.schemas import FEED_BARS, FEED_RESPONSES, RAW_BARS, UNIVERSE
from candlemill.session import build_session
from candlemill.settings import Settings
from candlemill.sinks.database import TABLE_NAME, DatabaseHistory
from candlemill.sinks.files import read_stage
from candlemill.sinks.parquet import ParquetHistory
from candlemill.sources.csv_files import read_lines
from candlemill.sources.live import Fetcher, FetchPolicy, LiveQuotes
from candlemill.sources.tables import Tables
from candlemill.streaming.bars import build_snapshot_writer
from candlemill.streaming.landing import read_landing, start

log = logging.getLogger("candlemill")

# Environment variables that keep database credentials out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "CANDLEMILL_DB_USER",
    "password": "CANDLEMILL_DB_PASSWORD",
}

_HELP = {
    "--data-dir": "the folder of the landed tables",
    "--raw": "the folder of the raw stage",
    "--processed": "the folder of the processed stage",
    "--backup": "the folder of the CSV backup, replaced by each load",
    "--history": "the folder of a Parquet history",
    "--jdbc-url": "the database that holds the history",
    "--landing": "the folder in which fetched data lands",
    "--progress": "the folder in which the stream saves its progress",
}


class Call:
    """The arguments of one invocation, and the objects that they stand for."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        """The session, started only for commands that need it."""
        return build_session(f"candlemill {self.args.command}")

    @property
    def tables(self) -> Tables:
        """The tables in ``--data-dir``."""
        return Tables(self.spark, self.args.data_dir)

    @property
    def landed(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The feed, its snapshots and the ticker list."""
        return self.tables.feed_bars, self.tables.feed_snapshots, self.tables.universe

    @property
    def fetcher(self) -> Fetcher:
        """Fetches from the function in ``--source`` into ``--landing``."""
        source = LiveQuotes(pkgutil.resolve_name(self.args.source))
        return Fetcher(source, self.args.landing, self.options(FetchPolicy))

    @property
    def live(self) -> tuple[Fetcher, DataFrame, dt.date]:
        """The fetcher, the ticker list and the last day of the period."""
        listed = [{"ticker": ticker} for ticker in self.args.tickers or ()]
        universe = (
            create_local_dataframe(self.spark, listed, UNIVERSE)
            if listed
            else self.tables.universe
        )
        return (
            self.fetcher,
            universe,
            self.args.as_of or today_in(self.settings.exchange_zone),
        )

    @property
    def outputs(self) -> tuple[History, str, Settings, str]:
        """The arguments of a whole run that follow its inputs."""
        backup_dir = self.args.backup
        return (
            self.target,
            backup_dir,
            self.settings,
            staged.get_skipped_dir(backup_dir),
        )

    @property
    def history(self) -> ParquetHistory:
        """The Parquet history in ``--history``."""
        return ParquetHistory(self.spark, self.args.history)

    @property
    def database(self) -> DatabaseHistory:
        """The table that ``--jdbc-url`` and ``--table`` name."""
        login = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return DatabaseHistory(self.spark, self.args.jdbc_url, self.args.table, login)

    @property
    def target(self) -> History:
        """Whichever of the two was given."""
        return self.database if self.args.jdbc_url else self.history

    @property
    def settings(self) -> Settings:
        """The market conventions."""
        return self.options(Settings)

    def options(self, kind: type):
        """Fill a dataclass from the options that :func:`_add_fields` made for it."""
        return kind(
            **{field.name: getattr(self.args, field.name) for field in fields(kind)}
        )


def run(call: Call) -> dict:
    """Load the latest landed snapshot, and print the run's report."""
    return asdict(daily.run_daily(*call.landed, *call.outputs))


def run_live(call: Call) -> dict:
    """Fetch from a live quote source, load what it gives, and print the run's report."""
    return asdict(daily.run_live(*call.live, *call.outputs))


def fetch(call: Call) -> dict:
    """Fetch from a live quote source, and only land its answers."""
    fetcher, universe, as_of = call.live
    return {
        "attempts": fetcher.fetch_listed(
            universe, as_of, call.args.lookback_months
        ).count()
    }


def archive(call: Call) -> dict:
    """Add the landed answers of a fetch to a data folder's feed, as its next snapshot."""
    responses = read_stage(call.spark, call.args.landing, FEED_RESPONSES)
    return asdict(
        land_snapshot(responses, call.tables, call.settings, call.args.attempts)
    )


def extract(call: Call) -> dict:
    """Stage the raw batch of the latest landed snapshot."""
    return {
        "rows_extracted": staged.extract_task(
            *call.landed, call.args.raw, call.settings
        )
    }


def extract_live(call: Call) -> dict:
    """Fetch from a live quote source, and stage the raw batch."""
    return {
        "rows_extracted": staged.extract_live_task(
            *call.live, call.args.raw, call.settings
        )
    }


def extract_csv(call: Call) -> dict:
    """Stage the raw batch of the latest landed snapshot as CSV files."""
    return {
        "rows_extracted": staged.extract_csv_task(
            *call.landed, call.args.raw, call.settings
        )
    }


def transform(call: Call) -> dict:
    """Turn the raw stage into a validated, processed stage."""
    rows = staged.transform_task(
        call.spark, call.args.raw, call.args.processed, call.settings
    )
    return {"rows_processed": rows}


def transform_csv(call: Call) -> dict:
    """Turn raw CSV files into validated CSV files of processed bars."""
    lines = read_lines(call.spark, call.args.raw)
    rows, set_aside = staged.transform_csv_task(
        lines, call.args.processed, call.settings
    )
    return {"rows_processed": rows, "lines_set_aside": set_aside}


def load(call: Call) -> dict:
    """Back up the processed stage and insert its new bars, or finish a load that stopped."""
    args = call.args
    rows = staged.load_task(
        call.spark, args.processed, call.target, args.backup, call.settings
    )
    return {"rows_inserted": rows}


def load_csv(call: Call) -> dict:
    """Insert the new bars of processed CSV files, such as a backup."""
    return {
        "rows_inserted": staged.load_csv_task(
            call.spark, call.args.processed, call.target
        )
    }


def append(call: Call) -> dict:
    """Append the raw stage's new bars, with indicators that continue the stored ones."""
    raw = read_stage(call.spark, call.args.raw, RAW_BARS)
    return {
        "rows_inserted": indicators.append_incremental(raw, call.history, call.settings)
    }


def catch_up(call: Call) -> dict:
    """Load every landed snapshot as its own daily run would have."""
    return asdict(
        snapshots.catch_up(*call.landed, call.target, call.args.backup, call.settings)
    )


def backfill(call: Call) -> dict:
    """Build a history from the whole feed archive."""
    feed, _, universe = call.landed
    return asdict(snapshots.backfill(feed, universe, call.target, call.settings))


def repair_gaps(call: Call) -> dict:
    """Fetch the market days that a history lacks, and count the holes by their outcome."""
    repair = gaps.repair_gaps(
        call.history, call.tables.universe, call.fetcher, call.settings
    )
    holes = dict(repair.holes.groupBy("outcome").count().collect())
    return {"rows_inserted": repair.rows_inserted, "holes": holes}


def stream(call: Call) -> None:
    """Load snapshots as they land, resuming from saved progress."""
    feed = read_landing(call.spark, call.args.landing, FEED_BARS)
    job = build_snapshot_writer(
        feed, call.tables, call.target, call.args.backup, call.settings
    )
    start(job, call.args.progress, call.args.interval).awaitTermination()


def merge(call: Call) -> dict:
    """Apply the feed's latest version of every bar to a history."""
    merged = corrections.merge_latest(
        call.tables.feed_bars, call.history, call.settings
    )
    return {"rows_inserted": merged.inserted, "rows_updated": merged.updated}


def rebuild(call: Call) -> None:
    """Recompute all indicators of a history."""
    indicators.rebuild(call.history.read(), call.history)


def compact(call: Call) -> None:
    """Rewrite a history as sorted, well-sized files, and print the folders no longer in use."""
    compaction.compact(call.history)
    print(*call.history.superseded_folders(), sep="\n")


def create_table(call: Call) -> None:
    """Create the database table that loads append to."""
    call.database.create()


def query(call: Call) -> None:
    """Run a ready-made query on a data folder, and show or save its result."""
    result = all_queries()[call.args.name](call.spark, call.args.data_dir)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        result.show(truncate=40)


def list_queries(call: Call) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:26}{_get_docstring_summary(function)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    _configure_logging(args.log_dir)
    try:
        counts = args.action(Call(args))
    except EtlError as error:
        if isinstance(error, daily.RunFailed):
            print(json.dumps(asdict(error.report)))
        log.exception("%s failed", args.command)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Describe every command and its options."""
    parser = argparse.ArgumentParser(
        "candlemill", description="Daily price bars on Spark."
    )
    parser.add_argument(
        "--log-dir", type=Path, help="also log to one file per day in this folder"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(action: Callable, *required: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in required:
            subparser.add_argument(option, required=True, help=_HELP[option])
        return subparser

    live = command(run_live, "--landing", "--backup")
    fetches = [command(fetch, "--landing"), command(extract_live, "--landing", "--raw")]
    repair = command(repair_gaps, "--data-dir", "--landing", "--history")
    for subparser in [live, *fetches]:
        listed = subparser.add_mutually_exclusive_group(required=True)
        listed.add_argument("--tickers", nargs="+", help="the tickers to fetch")
        listed.add_argument(
            "--data-dir", help="a folder whose universe table lists them"
        )
        subparser.add_argument(
            "--as-of",
            type=dt.date.fromisoformat,
            help="the period's last day; default: today",
        )
    for subparser in [live, *fetches, repair]:
        subparser.add_argument(
            "--source",
            default="candlemill.sources.live:yfinance_quotes",
            help="as module:function",
        )
        _add_dataclass_options(subparser, FetchPolicy)

    archived = command(archive, "--landing", "--data-dir")
    archived.add_argument(
        "--attempts", type=int, default=FetchPolicy.attempts, help="as fetched"
    )

    streamed = command(stream, "--data-dir", "--landing", "--progress", "--backup")
    streamed.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    loads = [
        command(run, "--data-dir", "--backup"),
        live,
        streamed,
        command(catch_up, "--data-dir", "--backup"),
        command(backfill, "--data-dir"),
        command(load, "--processed", "--backup"),
        command(load_csv, "--processed"),
    ]
    for subparser in loads:
        target = subparser.add_mutually_exclusive_group(required=True)
        for option in ("--history", "--jdbc-url"):
            target.add_argument(option, help=_HELP[option])
    for subparser in [*loads, command(create_table, "--jdbc-url")]:
        subparser.add_argument(
            "--table", default=TABLE_NAME, help="default: %(default)s"
        )

    steps = [
        *fetches,
        archived,
        repair,
        command(extract, "--data-dir", "--raw"),
        command(extract_csv, "--data-dir", "--raw"),
        command(transform, "--raw", "--processed"),
        command(transform_csv, "--raw", "--processed"),
        command(append, "--raw", "--history"),
        command(merge, "--data-dir", "--history"),
    ]
    for subparser in [*loads, *steps]:
        _add_dataclass_options(subparser, Settings)

    command(rebuild, "--history")
    command(compact, "--history")
    command(list_queries)
    named = command(query, "--data-dir")
    named.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="see list-queries"
    )
    named.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )
    return parser


def _add_dataclass_options(parser: argparse.ArgumentParser, kind: type) -> None:
    """Offer each field of a dataclass as an option, with the field's default."""
    for field in fields(kind):
        option = "--" + field.name.replace("_", "-")
        if field.type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _configure_logging(log_dir: Path | None) -> None:
    layout = "%(asctime)s %(levelname)s %(name)s: %(message)s"
    logging.basicConfig(format=layout)
    log.setLevel(logging.INFO)
    if log_dir:
        log_dir.mkdir(parents=True, exist_ok=True)
        to_file = logging.FileHandler(
            log_dir / f"{dt.date.today()}.log", encoding="utf-8"
        )
        to_file.setFormatter(logging.Formatter(layout))
        log.addHandler(to_file)
