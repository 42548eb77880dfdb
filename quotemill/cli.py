"""Maintain and query a daily stock-quote warehouse on Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.catalog import all_queries
from quotemill.functions.dates import is_between
from quotemill.market import reports
from quotemill.operators.history import distinct_dates
from quotemill.plans import (
    compaction,
    daily,
    holidays,
    intake,
    late_quotes,
    loading,
    processing,
    refresh,
    runs,
    star,
)
from quotemill.plans.current import History, read_current_quotes
from quotemill.quality.fact_checks import audit_facts
from quotemill.session import build_session
from quotemill.sources.board import read_saved_responses
from quotemill.sources.csv_formats import SNAPSHOT
from quotemill.sources.inputs import (
    DELIVERIES,
    HISTORY,
    HOLIDAYS,
    LATE_QUOTES,
    RESPONSES,
    WATCHLISTS,
)
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.board import FeedActivity, LatestQuotes, TickBars
from quotemill.streaming.health import FeedHealth
from quotemill.streaming.quotes import BoardIngest, DailyFacts, LateQuoteMerge
from quotemill.streaming.signals import LiveBreadth, PriceAlerts

# Exit code for a daily run with no successful response for its date, so a scheduler can alert.
# The run is not recorded as complete, so a later catch-up retries it.
EXIT_NO_BOARD_DATA = 3

STREAMING_JOBS = {
    job.name: job
    for job in (
        BoardIngest,
        DailyFacts,
        LateQuoteMerge,
        LatestQuotes,
        TickBars,
        FeedActivity,
        FeedHealth,
        LiveBreadth,
        PriceAlerts,
    )
}

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(args) or 0


def _list(args: Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _query(args: Namespace) -> None:
    """Run a query on the raw input tables."""
    _write_or_show(all_queries()[args.name](_build_session(args), args.data), args)


def _open(args: Namespace) -> None:
    """Initialize a warehouse from a full-history CSV or from the history table."""
    spark = _build_session(args)
    history = (
        SNAPSHOT.read(spark, [args.snapshot])
        if args.snapshot
        else HISTORY.read(spark, args.data)
    )
    _open_warehouse(args).open_history(history)


def _daily(args: Namespace) -> int:
    """Run the daily pipeline for one date, from price board responses to the fact table."""
    warehouse = _open_warehouse(args)
    responses = _read_responses(args)
    if not daily.run_day(warehouse, responses, args.date).board_answered:
        return EXIT_NO_BOARD_DATA
    runs.record_runs(warehouse, responses, [args.date])
    return 0


def _catch_up(args: Namespace) -> None:
    """Run the daily pipeline for every date in a range that has no completed run."""
    daily.catch_up(_open_warehouse(args), _read_responses(args), args.first, args.last)


def _process(args: Namespace) -> None:
    """Process one day's CSV drops, first landing deliveries from the files table if provided."""
    warehouse = _open_warehouse(args, args.drops)
    if args.data:
        is_due = is_between("folder_date", date.min, args.date)
        intake.land_deliveries(
            warehouse, DELIVERIES.read(warehouse.spark, args.data).filter(is_due)
        )
    processing.process_day(warehouse, args.date)
    star.load_processed(warehouse, warehouse.trading_days([args.date]))


def _refresh(args: Namespace) -> None:
    """Incrementally load new files and late quotes, and show the changed fact rows."""
    warehouse = _open_warehouse(args)
    feeds = {
        feed: feed.read(warehouse.spark, args.data)
        for feed in (DELIVERIES, LATE_QUOTES)
    }
    _write_or_show(refresh.refresh(warehouse, feeds, args.until).drop("before"), args)


def _calendar(args: Namespace) -> None:
    """Mark exchange holidays as non-trading days, and show the changed fact rows."""
    warehouse = _open_warehouse(args)
    holiday_dates = distinct_dates(
        HOLIDAYS.read(warehouse.spark, args.data), "holiday_date"
    )
    holidays.compare_calendar(warehouse, holiday_dates)
    _write_or_show(
        holidays.apply_calendar(warehouse, holiday_dates).drop("before"), args
    )


def _backfill(args: Namespace) -> None:
    """Rebuild facts and dimensions from stored history; the symbol dimension needs watchlists."""
    warehouse = _open_warehouse(args)
    quotes = read_current_quotes(warehouse)
    star.rebuild_star(warehouse, quotes)
    if args.data:
        watchlists = WATCHLISTS.read(warehouse.spark, args.data)
        warehouse.symbol_dim.rebuild(loading.build_symbol_dim(quotes, watchlists))


def _restate(args: Namespace) -> None:
    """Record late quotes and rewrite the affected fact rows."""
    warehouse = _open_warehouse(args)
    late_quotes_df = LATE_QUOTES.read(warehouse.spark, args.data)
    _write_or_show(late_quotes.restate_facts(warehouse, late_quotes_df), args)


def _audit(args: Namespace) -> None:
    """List the dates on which stored facts differ from those recomputed from the history."""
    warehouse = _open_warehouse(args)
    stored = warehouse.data_fact.read_between(first=args.since)
    expected = History.of(warehouse).facts_since(args.since)
    _write_or_show(audit_facts(stored, expected), args, order_by=["date"])


def _compact(args: Namespace) -> None:
    """Compact recent changes into table files; given a snapshot, also build the quotes table."""
    warehouse = _open_warehouse(args)
    compaction.compact_layers(warehouse)
    if args.snapshot:
        compaction.compact_snapshot(warehouse, args.snapshot)


def _merge(args: Namespace) -> None:
    """Record late quotes as corrections; the next run refreshes the facts."""
    warehouse = _open_warehouse(args)
    late_quotes.merge_late_quotes(
        warehouse, LATE_QUOTES.read(warehouse.spark, args.data)
    )


def _export(args: Namespace) -> None:
    """Export the full history as of a run date to a new directory as CSV."""
    SNAPSHOT.writer(_open_warehouse(args).history_as_of(args.date)).save(args.snapshot)


def _changes(args: Namespace) -> None:
    """Rank the latest session's symbols by their price changes."""
    latest_facts = reports.read_latest_sessions(_open_warehouse(args).data_fact, 1)
    _write_or_show(
        reports.rank_changes(latest_facts), args, order_by=["horizon", "position"]
    )


def _breadth(args: Namespace) -> None:
    """Count the symbols above and below their moving averages in the latest sessions."""
    facts = reports.read_latest_sessions(_open_warehouse(args).data_fact, args.sessions)
    _write_or_show(reports.count_breadth(facts), args, order_by=["ma_length", "date"])


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the warehouse's tables."""
    warehouse = _open_warehouse(args)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files landing in an inbox."""
    STREAMING_JOBS[args.job](_open_warehouse(args)).start(
        args.inbox, args.every
    ).awaitTermination()


def _build_session(args: Namespace) -> SparkSession:
    return build_session(f"quotemill {args.command}")


def _open_warehouse(args: Namespace, drops_dir: str | None = None) -> Warehouse:
    return Warehouse(_build_session(args), args.warehouse, args.period, drops_dir)


def _read_responses(args: Namespace) -> DataFrame:
    if args.responses:
        return read_saved_responses(_build_session(args), args.responses)
    return RESPONSES.read(_build_session(args), args.data)


def _write_or_show(
    df: DataFrame, args: Namespace, order_by: Sequence[str] = ()
) -> None:
    """Write all rows to the new ``--output`` directory if set; otherwise show the first rows."""
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        (df.orderBy(*order_by) if order_by else df).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    iso_date = date.fromisoformat
    data_help = "folder with the raw input tables"
    snapshot_help = "CSV with the header Symbol,Date,Close,Volume,Dayoff"

    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--period",
        choices=("day", "month"),
        default="day",
        help="partition size of new tables",
    )
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument("--data", required=True, help=data_help)
    response_opts = argparse.ArgumentParser(add_help=False)
    response_source = response_opts.add_mutually_exclusive_group(required=True)
    response_source.add_argument("--data", help=data_help)
    response_source.add_argument(
        "--responses", help="root of year/month/day folders of saved JSON bodies"
    )
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--date", type=iso_date, default=date.today(), help="run date; today by default"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder for the result; printed by default"
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        command.set_defaults(run=handler)
        return command

    add_command("list", _list)
    add_command("query", _query, data_opts, output_opts).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    history_source = add_command(
        "open", _open, warehouse_opts
    ).add_mutually_exclusive_group(required=True)
    history_source.add_argument("--snapshot", help=snapshot_help)
    history_source.add_argument("--data", help=data_help)
    add_command("daily", _daily, warehouse_opts, response_opts, date_opts)
    catch_up = add_command("catch-up", _catch_up, warehouse_opts, response_opts)
    catch_up.add_argument("--first", type=iso_date, required=True)
    catch_up.add_argument("--last", type=iso_date, required=True)
    delivery_source = add_command(
        "process", _process, warehouse_opts, date_opts
    ).add_mutually_exclusive_group()
    delivery_source.add_argument("--data", help=data_help)
    delivery_source.add_argument(
        "--drops", help="root of year/month/day folders of CSV files to read"
    )
    add_command(
        "refresh", _refresh, warehouse_opts, data_opts, output_opts
    ).add_argument(
        "--until",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="ignore later arrivals",
    )
    add_command("calendar", _calendar, warehouse_opts, data_opts, output_opts)
    add_command("backfill", _backfill, warehouse_opts).add_argument(
        "--data", help=data_help
    )
    add_command("restate", _restate, warehouse_opts, data_opts, output_opts)
    audit = add_command("audit", _audit, warehouse_opts, output_opts)
    audit.add_argument(
        "--since", type=iso_date, default=date.min, help="first date; all by default"
    )
    add_command("compact", _compact, warehouse_opts).add_argument(
        "--snapshot", help=snapshot_help
    )
    add_command("merge", _merge, warehouse_opts, data_opts)
    export = add_command("export", _export, warehouse_opts)
    export.add_argument("--snapshot", required=True, help=snapshot_help)
    export.add_argument(
        "--date", type=iso_date, default=date.max, help="the latest run by default"
    )
    add_command("changes", _changes, warehouse_opts, output_opts)
    breadth = add_command("breadth", _breadth, warehouse_opts, output_opts)
    breadth.add_argument("--sessions", type=int, default=reports.BREADTH_SESSIONS)
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("statement")
    stream = add_command("stream", _stream, warehouse_opts)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files land"
    )
    stream.add_argument(
        "--every", help='poll like this, as in "1 minute", instead of stopping'
    )
    return parser
