"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from keeperbook.analytics.service import outages
from keeperbook.audits.payouts import windfalls
from keeperbook.config import TRACKED_PROGRAM
from keeperbook.jobs import (
    gaps,
    history,
    ingest,
    lookups,
    progress,
    rewards,
    treasury,
    upkeep,
)
from keeperbook.plans.windows import parse_delivery
from keeperbook.queries.catalog import all_queries
from keeperbook.session import build_session
from keeperbook.sinks.store import Store
from keeperbook.sources import api, legacy, schemas
from keeperbook.sources.inputs import Inputs
from keeperbook.streaming import ingest as live_ingest
from keeperbook.streaming import keepers, monitoring, retries, sessions
from keeperbook.streaming import rewards as live_rewards
from keeperbook.streaming.landing import read_file_stream

# Maps each stream name to its job and input file schema.
_STREAMS = {
    "responses": (live_ingest.follow_responses, schemas.API_RESPONSES),
    "feed": (live_ingest.follow_feed, schemas.CHAIN_INSTRUCTIONS),
    "window-counts": (monitoring.follow_window_counts, schemas.CHAIN_INSTRUCTIONS),
    "stalls": (monitoring.follow_stalls, schemas.CHAIN_INSTRUCTIONS),
    "retries": (retries.follow_retries, schemas.CHAIN_INSTRUCTIONS),
    "provisional-rewards": (
        live_rewards.follow_provisional_rewards,
        schemas.CHAIN_INSTRUCTIONS,
    ),
    "commands": (live_rewards.follow_rewards_commands, schemas.CHAT_MESSAGES),
    "stats-commands": (live_rewards.follow_stats_commands, schemas.CHAT_MESSAGES),
    "keeper-counts": (keepers.follow_keeper_counts, schemas.KEEPER_TRANSACTIONS),
    "sessions": (sessions.follow_sessions, schemas.KEEPER_TRANSACTIONS),
}


def _correction(text: str) -> upkeep.Correction:
    day, consume_events, other_events = text.split(",")
    return upkeep.Correction(
        date.fromisoformat(day), float(consume_events), float(other_events)
    )


_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--store": {"required": True, "help": "root folder of the published tables"},
    "--program": {
        "default": TRACKED_PROGRAM,
        "help": "id of the program whose keepers are paid",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "run date; by default yesterday in UTC",
    },
    "--dates": {"type": date.fromisoformat, "nargs": "+", "help": "by default all"},
    "--strict": {
        "action": "store_true",
        "help": "fail if a date lacks exactly one rate",
    },
    "--first-window": {
        "type": datetime.fromisoformat,
        "help": "start, if no file is stored yet",
    },
    "--call": {
        "type": resolve_name,
        "help": "MODULE:FUNCTION that asks the API for one window",
    },
    "--old-root": {
        "help": "folder that holds raw/DATE/START-END.parquet in the old layout"
    },
    "--keeper-column": {
        "default": "keeper_address",
        "help": "address column of the old files",
    },
    "--landing": {
        "required": True,
        "help": "folder in which the files of the stream land",
    },
    "--format": {"default": "parquet", "choices": ["parquet", "json"]},
    "--every": {
        "help": "trigger interval, such as '1 minute'; by default stop when caught up"
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default print all its rows"
    },
    "start": {"type": datetime.fromisoformat},
    "end": {"type": datetime.fromisoformat},
    "since": {"type": date.fromisoformat},
    "corrections": {"type": _correction, "nargs": "+", "metavar": "DATE,CONSUME,OTHER"},
    "aspect": {"choices": ["dates", "holes", "outages", "windfalls"]},
    "address": {},
    "statement": {},
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
}


class _Run:
    """Runs subcommands with the parsed arguments. Each public method implements one subcommand."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark, self.args = spark, args

    @property
    def _inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.data)

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.args.store)

    def _rates(self) -> DataFrame:
        return upkeep.apply_rate_corrections(self._store, self._inputs.reward_rates())

    def _history_and_rates(self) -> tuple[DataFrame, DataFrame]:
        return self._store.transactions.read(), self._rates()

    def _response_source(self) -> DataFrame | api.Fetcher:
        if self.args.call is None:
            return self._inputs.api_responses()
        return api.make_api_fetcher(self.spark, self.args.call)

    def import_history(self) -> None:
        """Import a transaction history and its object listing, quarantining invalid rows."""
        print(history.import_history(self._store, self._inputs.keeper_transactions()))
        self._store.listing.publish(self._inputs.stored_objects())

    def ingest(self) -> None:
        """Ingest all landed API responses."""
        ingest.ingest_responses(
            self._store, self._inputs.api_responses(), self.args.program
        )

    def catch_up(self) -> None:
        """Resume incremental ingestion up to the first incomplete window."""
        root = self.args.old_root
        source = self._response_source()
        objects = (
            legacy.list_objects(self.spark, root)
            if root
            else self._inputs.stored_objects()
        )
        ingest.catch_up(
            self._store, objects, source, self.args.first_window, self.args.program
        )

    def backfill(self) -> None:
        """Reload the windows in a historical time range."""
        source = self._response_source()
        ingest.backfill(
            self._store, source, self.args.start, self.args.end, self.args.program
        )

    def repair(self) -> DataFrame:
        """Backfill missing windows where possible and report which are filled or still missing."""
        return ingest.backfill_missing_windows(
            self._store, self._response_source(), self.args.program
        )

    def update(self) -> None:
        """Ingest the backlog, close newly completed dates, and refresh the gap table."""
        source, args = self._response_source(), self.args
        upkeep.catch_up_and_close(
            self._store,
            source,
            self._rates(),
            args.first_window,
            args.program,
            args.strict,
        )
        self.refresh_gaps()

    def status(self) -> DataFrame:
        """Report loaded dates, missing intervals, or the related outages and windfall rewards."""
        reports = {"dates": progress.date_report, "holes": progress.hole_report}
        if self.args.aspect in reports:
            return reports[self.args.aspect](self._store)
        (transactions, rates), objects = (
            self._history_and_rates(),
            progress.list_loaded_objects(self._store),
        )
        if self.args.aspect == "outages":
            return outages(transactions, objects)
        return windfalls(transactions, rates, objects)

    def refresh_gaps(self) -> None:
        """Refresh the gap table from the transactions table."""
        gaps.refresh_gaps(self._store)

    def compact(self) -> None:
        """Compact each date's window files."""
        raw, root = None, self.args.old_root
        if root:
            dates = self.args.dates or legacy.list_raw_dates(self.spark, root)
            raw = legacy.read_raw_dates(
                self.spark, root, dates, self.args.keeper_column
            )
        history.compact_days(self._store, self.args.dates, raw)

    def daily_rewards(self) -> None:
        """Publish the rewards for one date."""
        inputs = self._history_and_rates()
        rewards.publish_daily_rewards(
            self._store, *inputs, self.args.date, self.args.strict
        )

    def totals(self) -> None:
        """Publish the totals as of a date."""
        rewards.publish_totals(self._store, self.args.date)

    def profiles(self) -> None:
        """Publish the keeper profiles as of a date."""
        rewards.publish_profiles(
            self._store, self._store.transactions.read(), self.args.date
        )

    def close_day(self) -> None:
        """Publish a date's rewards, then the totals and profiles."""
        rewards.close_day(
            self._store, *self._history_and_rates(), self.args.date, self.args.strict
        )

    def close_history(self) -> None:
        """Publish rewards and totals for every date through the run date, then the profiles."""
        inputs = self._history_and_rates()
        rewards.close_history(self._store, *inputs, self.args.date, self.args.strict)

    def refresh_totals(self) -> None:
        """Recompute totals from a date onward, and both snapshots, after closing an older date."""
        rewards.refresh_totals(
            self._store, self._store.transactions.read(), self.args.since
        )

    def correct_rates(self) -> DataFrame:
        """Recompute rewards with corrected pool amounts and report the totals before and after."""
        transactions = self._store.transactions.read()
        return upkeep.correct_rates(self._store, transactions, self.args.corrections)

    def reconcile(self) -> DataFrame:
        """Report each wallet's underpayment or overpayment, by default through the last close."""
        end_date = self.args.date or rewards.get_last_closed_date(self._store)
        inputs = (*self._history_and_rates(), self._inputs.token_transfers())
        return treasury.reconcile_payouts(self._store, *inputs, end_date)

    def restate(self) -> DataFrame:
        """Merge refetched responses, restate the published results, and report the changes."""
        last_closed = rewards.get_last_closed_date(self._store)
        refetched_rows = parse_delivery(
            self._inputs.api_responses(), self.args.program
        ).rows
        history.merge_transactions(self._store, refetched_rows)
        merged, rates = self._history_and_rates()
        changes = rewards.restate_rewards(
            self._store, merged, refetched_rows, rates, last_closed
        )
        rewards.publish_profiles(self._store, merged, last_closed)
        return changes

    def reward_feed(self) -> None:
        """Run the end-to-end pipeline from the raw feed to published totals."""
        feed = self._inputs.chain_instructions()
        rates = self._rates()
        rewards.reward_feed(self._store, feed, rates, self.args.program)

    def lookup(self) -> DataFrame:
        """Look up one wallet in the current snapshots."""
        return lookups.look_up_wallet(self._store, self.args.address)

    def answer(self) -> DataFrame:
        """Answer all chat commands from the current snapshots."""
        return lookups.answer_commands(self._store, self._inputs.chat_messages())

    def sql(self) -> DataFrame:
        """Query the store's tables by name; the run date is bound to :as_of_date."""
        return lookups.run_sql(self._store, self.args.statement, self.args.date)

    def follow(self) -> None:
        """Run a streaming job on a landing directory."""
        job, schema = _STREAMS[self.args.stream]
        arg_factories = {"program": lambda: self.args.program, "rates": self._rates}
        job_params = inspect.signature(job).parameters
        kwargs = {
            name: factory()
            for name, factory in arg_factories.items()
            if name in job_params
        }
        stream = read_file_stream(
            self.spark, self.args.landing, schema, self.args.format
        )
        job(self._store, stream, every=self.args.every, **kwargs).awaitTermination()

    def report(self) -> DataFrame:
        """Run a predefined query against a data directory."""
        return all_queries()[self.args.query](self.spark, self.args.data)


_COMMANDS: dict[Callable[[_Run], DataFrame | None], str] = {
    _Run.import_history: "--data --store",
    _Run.ingest: "--data --store --program",
    _Run.catch_up: "--data --store --program --call --old-root --first-window",
    _Run.backfill: "--data --store --program --call start end",
    _Run.repair: "--data --store --program --call --output",
    _Run.update: "--data --store --program --call --first-window --strict",
    _Run.status: "--data --store --output aspect",
    _Run.refresh_gaps: "--store",
    _Run.compact: "--store --dates --old-root --keeper-column",
    _Run.daily_rewards: "--data --store --date --strict",
    _Run.totals: "--store --date",
    _Run.profiles: "--store --date",
    _Run.close_day: "--data --store --date --strict",
    _Run.close_history: "--data --store --date --strict",
    _Run.refresh_totals: "--store since",
    _Run.correct_rates: "--store --output corrections",
    _Run.reconcile: "--data --store --date --output",
    _Run.restate: "--data --store --program --output",
    _Run.reward_feed: "--data --store --program",
    _Run.lookup: "--store --output address",
    _Run.answer: "--data --store --output",
    _Run.sql: "--store --date --output statement",
    _Run.follow: "--data --store --program --landing --format --every stream",
    _Run.report: "--data --output query",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keeperbook", description="Keeper rewards on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time to the driver."""
    print("", *df.columns, "", sep="|")
    string_df = df.select(
        *(df[index].cast("string") for index in range(len(df.columns)))
    )
    for row in string_df.toLocalIterator():
        print("", *("NULL" if value is None else value for value in row), "", sep="|")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    result = args.action(_Run(spark, args))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_rows(result)
