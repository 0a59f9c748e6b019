"""The command line: one command for each job that an operator or a scheduler starts."""

import argparse
import inspect
import logging
import signal
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickwork import schemas
from wickwork.deployment import Deployment
from wickwork.functions.clock import DAY, HOUR, SECOND
from wickwork.history.backfill import backfill
from wickwork.history.trading import summarize_daily_trading
from wickwork.plans import catalog
from wickwork.reports.dashboard import Dashboard
from wickwork.session import build_session
from wickwork.sources.csv_files import read_csv
from wickwork.sources.dataset import read_table, stream_table
from wickwork.sources.files import Location
from wickwork.sources.registry import get_latest_schema
from wickwork.sources.topics import Subscription
from wickwork.streaming.alerts import AlertTracker
from wickwork.streaming.consumers import TradeStream, start_console_candles
from wickwork.streaming.jobs import AVAILABLE_NOW, TriggerInterval, Job
from wickwork.streaming.live import LiveIngest
from wickwork.streaming.signals import LiveSignals
from wickwork.warehouse.export import export_layer
from wickwork.warehouse.incremental import IncrementalUpdate
from wickwork.warehouse.maintenance import run_maintenance
from wickwork.warehouse.models import MODELS
from wickwork.warehouse.quality import QualityReport
from wickwork.warehouse.refresh import full_refresh
from wickwork.warehouse.selection import check_selected, run_selected

Options = argparse.Namespace

SUCCESS = 0
CHECKS_FAILED = 3

# Each panel with the options that it takes.
PANELS = {
    "market_sentiment": (Dashboard.market_sentiment, ()),
    "market_series": (Dashboard.market_series, ("start", "end")),
    "data_lag": (Dashboard.data_lag, ("end", "symbol")),
    "completeness": (Dashboard.completeness, ("end", "symbol")),
    "price_action": (Dashboard.price_action, ("start", "end", "symbol")),
    "top_movers": (Dashboard.top_movers, ()),
    "live_signals": (Dashboard.live_signals, ("symbol",)),
    "symbol_directory": (Dashboard.symbol_directory, ("symbol",)),
}
# The columns in which a query's result counts failed quality checks.
FAILURE_COUNT_COLUMNS = ("failures", "failed_checks")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    if options.run is None:
        for name, query in catalog.queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return SUCCESS
    return options.run(spark or build_session(), options) or SUCCESS


def _query(spark: SparkSession, options: Options) -> int:
    """Run one of the listed queries over a data folder."""
    rows = catalog.queries()[options.name](spark, options.data)
    _output_results(rows, options)
    counts = [name for name in FAILURE_COUNT_COLUMNS if name in rows.columns]
    passed = all(rows.filter(rows[name] > 0).isEmpty() for name in counts)
    return SUCCESS if passed else CHECKS_FAILED


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a statement over the warehouse's tables, which are named like gold.market_breadth."""
    _build_deployment(spark, options).warehouse.publish()
    _output_results(spark.sql(options.statement), options)


def _setup(spark: SparkSession, options: Options) -> None:
    """Create the missing stores, and make sure that they and the executors can be reached."""
    site = _build_deployment(spark, options)
    stores = {"topic": site.topic, "candle log": site.log, "archive": site.archive}
    ready = [(name, type(store.create()).__name__) for name, store in stores.items()]
    spark.createDataFrame(ready, "store string, kind string").show(truncate=False)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Publish the arriving exchange messages, and feed the candle log and the archive."""
    job = _build_live_ingest(spark, options)
    messages = stream_table(spark, options.data, "trade_messages")
    _await_termination(
        job.catch_up(messages)
        if options.once
        else job.start(messages, **_get_trigger_options(options))
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Only publish the arriving exchange messages to the topic."""
    messages = stream_table(spark, options.data, "trade_messages")
    _await_termination(
        _build_live_ingest(spark, options).start_producer(
            messages, **_get_trigger_options(options)
        )
    )


def _candles(spark: SparkSession, options: Options) -> None:
    """Only feed the candle log from the topic."""
    _await_termination(
        _build_live_ingest(spark, options).start_candles(
            **_get_trigger_options(options)
        )
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Only feed the trade archive from the topic."""
    _await_termination(
        _build_live_ingest(spark, options).start_archive(
            **_get_trigger_options(options)
        )
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Print the topic's changing candles."""
    site = _build_deployment(spark, options)
    work = site.work("console")
    frames = site.topic.read_stream(
        Subscription(options.start_at, options.max_records), work
    )
    stream = TradeStream(
        frames, get_latest_schema(read_table(spark, options.data, "schema_versions"))
    )
    _await_termination(
        start_console_candles(
            stream, work, rows_shown=options.rows, **_get_trigger_options(options)
        )
    )


def _signals(spark: SparkSession, options: Options) -> None:
    """Follow the candle log and keep every symbol's current signal."""
    site = _build_deployment(spark, options)
    if site.jdbc_url:
        raise SystemExit("only a candle log in a folder can be followed as a stream")
    signals = LiveSignals(site.work("signals"))
    _await_termination(
        signals.start(site.log.read_stream(), **_get_trigger_options(options))
    )
    _output_results(signals.current(), options)


def _alerts(spark: SparkSession, options: Options) -> None:
    """Follow the arriving metric samples and keep the state of every alert."""
    tracker = AlertTracker(_build_deployment(spark, options).work("alerts"))
    samples = stream_table(spark, options.data, "metric_samples")
    _await_termination(tracker.start(samples, **_get_trigger_options(options)))
    _output_results(tracker.states(), options)


def _refresh(spark: SparkSession, options: Options) -> int:
    """Rebuild and check all models, or the selected ones from their stored parents."""
    warehouse = _build_deployment(spark, options).warehouse.publish()
    listings = _read_listings(spark, options)
    if options.select:
        warehouse.load_listings(listings)
        run_selected(warehouse, options.select)
        return _get_exit_code(check_selected(warehouse, options.select))
    summary, report = full_refresh(warehouse, warehouse.log.read(), listings)
    summary.show(truncate=False)
    return _get_exit_code(report)


def _update(spark: SparkSession, options: Options) -> int:
    """Merge the new rows of the candle log into all or the selected models, and check them."""
    warehouse = _build_deployment(spark, options).warehouse.publish()
    warehouse.store_symbols(_read_listings(spark, options))
    update = IncrementalUpdate(
        warehouse, set(options.select or MODELS) - {"staged_candles"}
    )
    with update.running():
        return _get_exit_code(update.check())


def _test(spark: SparkSession, options: Options) -> int:
    """Check all or the selected models as they are stored."""
    report = check_selected(
        _build_deployment(spark, options).warehouse, options.select or MODELS
    )
    _output_results(report.results, options)
    return _get_exit_code(report)


def _maintain(spark: SparkSession, options: Options) -> None:
    """Merge the small files of the log and the signal mart through a day, and store statistics."""
    _output_results(
        run_maintenance(_build_deployment(spark, options).warehouse, options.day),
        options,
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Write one day of every gold table to the lake as CSV."""
    site = _build_deployment(spark, options)
    for snapshot in export_layer(site.warehouse.layer("gold"), site.lake, options.day):
        print((site.lake / snapshot.path).path)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Add to the candle log the minutes of a day that only the archive has."""
    site = _build_deployment(spark, options)
    backfill(site.log, site.history.read(options.since or options.day, options.day))


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a day of the live archive into the compacted one."""
    _build_deployment(spark, options).history.compact(
        options.since or options.day, options.day
    )


def _history(spark: SparkSession, options: Options) -> None:
    """Summarise the archived trades of some days per symbol."""
    trades = _build_deployment(spark, options).history.read(
        options.since or options.day, options.day
    )
    _output_results(summarize_daily_trading(trades), options)


def _report(spark: SparkSession, options: Options) -> None:
    """Show a dashboard panel from the stored gold tables."""
    panel, names = PANELS[options.panel]
    chosen = vars(options) | {"start": options.start or options.end - HOUR}
    dashboard = Dashboard(_build_deployment(spark, options).warehouse)
    _output_results(panel(dashboard, *[chosen[name] for name in names]), options)


def _build_deployment(spark: SparkSession, options: Options) -> Deployment:
    settings = tomllib.loads(options.settings.read_text()) if options.settings else {}
    return Deployment(Location(spark, options.home), **settings)


def _build_live_ingest(spark: SparkSession, options: Options) -> LiveIngest:
    site = _build_deployment(spark, options)
    return LiveIngest(
        get_latest_schema(read_table(spark, options.data, "schema_versions")),
        site.topic,
        site.log,
        site.archive,
        site.work("ingest"),
        Subscription(options.start_at, options.max_records),
        site.partition_drift_seconds * SECOND,
    ).set_up()


def _read_listings(spark: SparkSession, options: Options) -> DataFrame:
    return read_csv(spark, options.symbols, schemas.SYMBOL_LISTINGS, header=True)


def _get_exit_code(report: QualityReport) -> int:
    return SUCCESS if report.passed else CHECKS_FAILED


def _get_trigger_options(options: Options) -> dict[str, TriggerInterval]:
    if options.once:
        return {"interval": AVAILABLE_NOW}
    return {} if options.interval is None else {"interval": options.interval * SECOND}


def _await_termination(job: Job) -> None:
    """Wait for a job. An interrupt or a termination lets it finish its batch and then ends it."""
    signals = (signal.SIGINT, signal.SIGTERM)
    earlier = [
        signal.signal(number, lambda *_: job.request_stop()) for number in signals
    ]
    try:
        job.wait()
    finally:
        for number, handler in zip(signals, earlier):
            signal.signal(number, handler)


def _output_results(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
    for field in rows.schema:
        if figures := {
            key: n for key, n in field.metadata.items() if isinstance(n, float)
        }:
            print(f"{field.name}: {figures}")


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None)
    home, data, result, stream, topic, symbols, select, day, since = (
        argparse.ArgumentParser(add_help=False) for _ in range(9)
    )
    home.add_argument("--home", required=True, help="the folder of the lasting stores")
    home.add_argument(
        "--settings", type=Path, help="a TOML file on broker, database and leader"
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    result.add_argument("--output", help="a new Parquet folder for the result")
    result.add_argument(
        "--rows", type=int, default=60, help="the rows to show without --output"
    )
    pace = stream.add_mutually_exclusive_group()
    pace.add_argument(
        "--once", action="store_true", help="end after what has arrived so far"
    )
    pace.add_argument(
        "--interval", type=float, metavar="SECONDS", help="the time between batches"
    )
    select.add_argument(
        "--select", nargs="+", choices=MODELS, metavar="MODEL", help="only these"
    )
    topic.add_argument("--start-at", choices=["earliest", "latest"], default="earliest")
    topic.add_argument(
        "--max-records", type=int, help="the most records that a batch takes"
    )
    symbols.add_argument(
        "--symbols", required=True, help="the symbol list, as CSV with a header"
    )
    day.add_argument("--day", type=date.fromisoformat, default=now.date() - DAY)
    since.add_argument(
        "--since", type=date.fromisoformat, help="begin with this earlier day"
    )

    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        text = inspect.getdoc(run)
        command = commands.add_parser(name, parents=shared, help=text, description=text)
        command.set_defaults(run=run)
        return command

    add(_query, data, result).add_argument(
        "name", choices=catalog.queries(), metavar="name"
    )
    add(_setup, home)
    add(_ingest, home, data, stream, topic)
    add(_publish, home, data, stream, topic)
    add(_candles, home, data, stream, topic)
    add(_archive, home, data, stream, topic)
    watch = add(_watch, home, data, stream, topic)
    watch.add_argument(
        "--rows", type=int, help="the most candles to print per batch; all"
    )
    add(_signals, home, stream, result)
    add(_alerts, home, data, stream, result)
    add(_refresh, home, symbols, select)
    add(_update, home, symbols, select)
    add(_test, home, select, result)
    add(_maintain, home, day, result)
    add(_sql, home, result).add_argument("statement")
    add(_export, home, day)
    add(_backfill, home, day, since)
    add(_compact, home, day, since)
    add(_history, home, day, since, result)
    report = add(_report, home, result)
    report.add_argument("panel", choices=PANELS)
    report.add_argument("--symbol")
    report.add_argument(
        "--start", type=datetime.fromisoformat, help="UTC; an hour before the end"
    )
    report.add_argument(
        "--end", type=datetime.fromisoformat, default=now, help="UTC; now"
    )
    return parser
