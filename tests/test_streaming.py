"""Tests for streaming jobs across batch sizes, restarts and replayed batches."""

import random
import time
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.support import awkward, captured, rows, wire
from tests.support.compare import assert_rows, assert_same_rows, run_sql
from tests.support.rows import MINUTES_PER_DAY, at, make_candle
from wickwork import schemas, sql
from wickwork.functions.clock import MINUTE
from wickwork.plans import streaming
from wickwork.sources.archive import TradeArchive
from wickwork.sources.batch_state import BatchOutput
from wickwork.sources.candle_log import CandleLog, DatabaseLog
from wickwork.sources.tables import ParquetTable
from wickwork.sources.topics import FolderTopic, Subscription
from wickwork.streaming import consumers
from wickwork.streaming.candles import IncrementalCandleAggregator
from wickwork.streaming.dedup import start_dedup
from wickwork.streaming.jobs import AVAILABLE_NOW
from wickwork.streaming.live import LiveIngest
from wickwork.streaming.signals import LiveSignals
from wickwork.streaming.staged import StagedCandles
from wickwork.warehouse.bronze import get_latest_versions


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, base_dir, schema):
        self.table = ParquetTable(base_dir / "inbox").create(schema)
        self.stream = self.table.read_stream(max_files_per_batch=1)

    def put(self, *batches):
        for batch in batches:
            self.table.append(
                rows.create_df(self.table.spark, self.stream.schema, batch).coalesce(1)
            )
        return self


def make_framed_record(offset, event_time, price, appended_at=None):
    value = wire.encode_header() + wire.encode_trade_body("A", event_time, price)
    return rows.make_topic_record(offset, value, appended_at or event_time)


def with_minute_windows(trades):
    sorted_trades = sorted(
        trades, key=lambda t: (t["event_time"], t["partition_no"], t["log_offset"])
    )
    starts = [
        trade["event_time"].replace(second=0, microsecond=0) for trade in sorted_trades
    ]
    return [
        t | {"window_start": s, "window_end": s + MINUTE}
        for t, s in zip(sorted_trades, starts)
    ]


def expected_from_log(query_name, log):
    return run_sql(
        sql.statement(query_name),
        candles_log=rows.table(schemas.CANDLES_LOG, log),
        symbol_listings=rows.table(schemas.SYMBOL_LISTINGS, []),
    )


def test_published_records_match_parsed_trades(spark, data_dir):
    schema = captured.load_trade_schemas(data_dir)[-1]

    def to_published_record(trade):
        timestamps = [
            rows.to_epoch_millis(trade[name])
            for name in ("event_time", "processing_time")
        ]
        fields = [trade["symbol"], trade["price"], trade["quantity"], *timestamps]
        value = wire.encode_header(schema.number) + wire.encode(fields, schema.fields)
        return trade | {"msg_key": trade["symbol"], "value_hex": value.hex().upper()}

    trades = run_sql(sql.statement("message_parse"), data_dir).to_pylist()
    assert_rows(
        streaming.stream_publish_trades(spark, data_dir),
        map(to_published_record, trades),
    )


def test_archive_contains_all_decodable_records(spark, data_dir):
    expected = [
        trade
        | {
            "event_timestamp": trade["event_time"],
            "event_date": trade["event_time"].date(),
        }
        | {"processing_timestamp": trade["processing_time"]}
        for trade in captured.trades(data_dir)
    ]
    assert_rows(streaming.stream_trade_archive(spark, data_dir), expected)


def test_candle_log_aggregates_only_on_time_trades(spark, data_dir):
    def build_expected_candle(trades):
        prices = [trade["price"] for trade in trades]
        totals = {
            "volume": sum(trade["quantity"] for trade in trades),
            "num_trades": len(trades),
        }
        ohlc = {
            "open": prices[0],
            "high": max(prices),
            "low": min(prices),
            "close": prices[-1],
        }
        return trades[0] | totals | ohlc

    trades = with_minute_windows(captured.trades(data_dir))
    on_time_trades = [
        trade for trade in trades if trade["appended_at"] < trade["window_end"] + MINUTE
    ]
    expected = map(
        build_expected_candle,
        captured.group_rows(on_time_trades, "symbol", "window_start").values(),
    )
    assert_rows(streaming.stream_candle_log(spark, data_dir), expected)


def test_console_candles_drop_only_trades_behind_watermark(spark, data_dir):
    trades = with_minute_windows(captured.trades(data_dir))

    def is_within_watermark(trade):
        max_event_time = max(
            t["event_time"] for t in trades if t["appended_at"] <= trade["appended_at"]
        )
        return trade["window_end"] + MINUTE > max_event_time

    candles = streaming.stream_console_candles(spark, data_dir).collect()
    actual = {(row.symbol, row.window_start): row[3:] for row in candles}
    trades_by_window = captured.group_rows(trades, "symbol", "window_start")
    assert actual.keys() <= trades_by_window.keys()
    for key, window_trades in trades_by_window.items():
        subsets = product(
            *([[t]] if is_within_watermark(t) else [[t], []] for t in window_trades)
        )
        assert actual.get(key, ()) in [
            expected_candle_values(sum(subset, [])) for subset in subsets
        ]


def expected_candle_values(trades):
    if not trades:
        return ()
    prices = [t["price"] for t in trades]
    volume = sum(t["quantity"] for t in trades)
    return (
        prices[0],
        max(prices),
        min(prices),
        prices[-1],
        pytest.approx(volume),
        len(trades),
    )


def test_candles_are_unaffected_by_partition_lag(folder):
    def make_partition_records(partition_no, *events):
        return [
            make_framed_record(n, ts, n + partition_no) | {"partition_no": partition_no}
            for n, ts in events
        ]

    leading = make_partition_records(
        0, (1, at(0, 10)), (3, at(0, 40)), (5, at(10)), (7, at(MINUTES_PER_DAY))
    )
    lagging = make_partition_records(1, (1, at(0, 5)), (3, at(0, 20)), (5, at(10, 30)))

    def run_candle_job(name, *batches):
        source = FileStreamSource(folder / name, schemas.TRADE_FRAMES)
        log = CandleLog(folder / name / "log")
        stream = consumers.TradeStream(source.put(*batches).stream, wire.TRADE_SCHEMA)
        consumers.start_candle_log(stream, log, folder / name, AVAILABLE_NOW).wait()
        latest_df = get_latest_versions(log.read())
        return rows.values(latest_df, "window_start", "open", "close", "num_trades")

    candles_with_lag = run_candle_job(
        "apart", leading[:3], leading[3:], lagging[:1], lagging[2:], lagging[1:2]
    )
    assert candles_with_lag == run_candle_job("together", leading + lagging)
    assert candles_with_lag[0] == (at(), 2, 3, 4)


def test_candles_accumulate_across_restarts_and_closed_windows_are_evicted(
    spark, folder, database_url
):
    source = FileStreamSource(folder, schemas.TRADE_FRAMES)
    stream = consumers.TradeStream(
        source.stream, wire.TRADE_SCHEMA, ParquetTable(folder / "bad")
    )
    log = DatabaseLog(spark, database_url, "log")

    def run_and_count_state_rows(*batches):
        source.put(*batches)
        consumers.start_candle_log(
            stream, log, folder / "checkpoint", AVAILABLE_NOW
        ).wait()
        state = IncrementalCandleAggregator(
            folder / "checkpoint" / "minutes", MINUTE
        ).at_hand
        return state.latest(schemas.struct(symbol=schemas.STRING)).count()

    future_record = make_framed_record(
        2, at(7 * MINUTES_PER_DAY), 1, appended_at=at(0, 11)
    )
    run_and_count_state_rows(
        [
            make_framed_record(1, at(0, 10), 5),
            future_record,
            rows.make_topic_record(3, b"junk"),
        ],
        [make_framed_record(4, at(0, 20), 6)],
    )
    before_cutoff = make_framed_record(5, at(0, 1), 4, at(1, 59))
    at_cutoff = make_framed_record(6, at(0, 2), 3, at(2))
    open_window_count = run_and_count_state_rows(
        [before_cutoff, at_cutoff, make_framed_record(7, at(9), 7)],
        [make_framed_record(8, at(9, 5), 8)],
    )

    assert open_window_count == 2
    first_window_df = log.read().filter("close BETWEEN 3 AND 6")
    versions = rows.values(first_window_df, "batch_id", "open", "close", "num_trades")
    assert versions == [(0, 5, 5, 1), (1, 5, 6, 2), (2, 4, 6, 3)]
    assert rows.values(stream.quarantine.read(), "reason", "msg_value") == [
        ("too_short", b"junk")
    ]


def test_write_error_fails_batch_and_restart_retries_it(folder, monkeypatch):
    def fail_append(log, candles_df, **options):
        raise OSError("the store is down")

    source = FileStreamSource(folder, schemas.TRADE_FRAMES).put(
        [make_framed_record(1, at(), 5)]
    )
    stream = consumers.TradeStream(source.stream, wire.TRADE_SCHEMA)
    log = CandleLog(folder / "log")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(CandleLog, "append", fail_append)
        consumers.start_candle_log(stream, log, folder, AVAILABLE_NOW).wait()
    consumers.start_candle_log(stream, log, folder, AVAILABLE_NOW).wait()
    assert rows.values(log.read(), "num_trades") == [1]


def test_task_retries_do_not_lose_or_duplicate_trades(folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine went down")

    records = [
        make_framed_record(offset, at(seconds=offset % 50), 5)
        for offset in range(45_000)
    ]
    source = FileStreamSource(folder, schemas.TRADE_FRAMES).put(records)
    frames_df = source.stream.mapInArrow(fail_first_attempt, schemas.TRADE_FRAMES)
    stream = consumers.TradeStream(frames_df, wire.TRADE_SCHEMA)
    raw_table = ParquetTable(folder / "raw")
    log = CandleLog(folder / "log")
    archive = TradeArchive(folder / "kept")
    consumers.start_raw_sink(frames_df, raw_table, folder, AVAILABLE_NOW).wait()
    consumers.start_trade_archive(stream, archive, folder, AVAILABLE_NOW).wait()
    consumers.start_candle_log(stream, log, folder, AVAILABLE_NOW).wait()
    assert raw_table.read().count() == archive.read().count() == len(records)
    assert rows.values(log.read(), "num_trades") == [len(records)]


def test_console_prints_untruncated_output_and_reports_dropped_rows(folder, capsys):
    event_times = [at(0, 30), at(2, 10), at(2, 20), at(0, 50)]
    batches = [
        [make_framed_record(offset, ts, 5)] for offset, ts in enumerate(event_times)
    ]
    batches[0] += [make_framed_record(10 + n, at(-1 - n), 77) for n in range(129)]
    batches[3] += [make_framed_record(200 + n, at(0, 51), 5) for n in range(6)]
    source = FileStreamSource(folder, schemas.TRADE_FRAMES).put(*batches)
    stream = consumers.TradeStream(source.stream, wire.TRADE_SCHEMA)
    consumers.start_console_candles(stream, folder, AVAILABLE_NOW).wait()
    stdout = capsys.readouterr().out
    assert "|2025-03-08 00:02:00|2025-03-08 00:03:00|" in stdout
    assert (
        "Batch 2: 0 late rows dropped" in stdout
        and "Batch 3: 7 late rows dropped" in stdout
    )
    assert stdout.count("|77.0|77.0|77.0| 77.0|") == 129


@pytest.mark.parametrize("start, first_offset", [("earliest", 0), ("latest", 100)])
def test_backlog_is_delivered_exactly_once_in_bounded_batches(
    spark, folder, start, first_offset
):
    topic = FolderTopic(folder / "topic", segment_records=4)
    sink = ParquetTable(folder / "store")
    offsets = [*range(0, 30, 3), *range(100, 105)]
    batch_sizes = []

    def append_and_start(new_offsets, trigger):
        records = [rows.make_topic_record(offset, None) for offset in new_offsets]
        topic.append(rows.create_df(spark, schemas.TRADE_FRAMES, records).coalesce(1))
        frames_df = topic.read_stream(
            Subscription(start, max_records_per_batch=4), folder
        )
        return consumers.start_raw_sink(frames_df, sink, folder, trigger)

    append_and_start(offsets[:10], MINUTE).stop()
    assert sink.read().count() < 10
    job = append_and_start(offsets[10:], AVAILABLE_NOW)
    job.reporting(lambda progress: batch_sizes.append(progress.numInputRows)).wait()
    assert rows.values(sink.read(), "log_offset") == [
        n for n in offsets if n >= first_offset
    ]
    assert max(batch_sizes) == 4


def test_dedup_drops_duplicate_trades_regardless_of_lateness(folder):
    def make_feed_message(message_id, minute, feed="f", **fields):
        return rows.make_message(message_id, rows.payload(**fields), at(minute), feed)

    source = FileStreamSource(folder, schemas.TRADE_MESSAGES)
    sink = BatchOutput(folder / "kept")
    first_batch = [
        make_feed_message(1, 2),
        make_feed_message(3, 1),
        make_feed_message(2, 1, p="9.0"),
        make_feed_message(4, 1, t=...),
        make_feed_message(5, 1, t=...),
    ]
    second_batch = [
        make_feed_message(6, 900 * MINUTES_PER_DAY),
        make_feed_message(7, 9, feed="g"),
        make_feed_message(8, 9, s="aaa"),
        first_batch[2],
    ]
    for batch in (first_batch, second_batch):
        job = start_dedup(source.put(batch).stream, sink, folder, AVAILABLE_NOW)
        job.wait()
    assert rows.values(sink.read(), "message_id") == [2, 4, 5, 7, 8]
    assert (
        job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 3
    ), "only numbered trades"


def test_live_jobs_run_concurrently_and_resume_after_stop(folder):
    source = FileStreamSource(folder, schemas.TRADE_MESSAGES).put(
        [rows.make_message(1, rows.payload())]
    )
    sinks = (
        FolderTopic(folder / "topic"),
        CandleLog(folder / "log"),
        TradeArchive(folder / "kept"),
    )
    ingest = LiveIngest(wire.TRADE_SCHEMA, *sinks, folder)
    job = ingest.start(source.stream)
    deadline = time.monotonic() + 120
    while ingest.log.read().isEmpty() and time.monotonic() < deadline:
        time.sleep(0.5)
    job.stop()
    assert not ingest.log.read().isEmpty() and not any(
        query.isActive for query in job.queries
    )
    ingest.catch_up(source.put([rows.make_message(2, rows.payload())]).stream).wait()
    assert ingest.describe().collect() == [("AAA", at().date(), 2, 4, 1, 2, 4)]


def test_staged_candles_handle_out_of_order_rows_duplicates_and_partial_writes(
    folder, monkeypatch
):
    log = awkward.generate_candle_log(
        random.Random(2), [at(), at(MINUTES_PER_DAY)], per_session=200
    )
    random.Random(3).shuffle(log)
    source = FileStreamSource(folder, schemas.CANDLES_LOG)
    staged = StagedCandles(folder)
    staged.start(source.put(log[:200], log[:400]).stream, AVAILABLE_NOW).wait()
    original_write = ParquetTable._write

    def fail_after_partial_write(table, candles_df, mode, **options):
        if table != staged.table:
            return original_write(table, candles_df, mode, **options)
        original_write(table, candles_df.filter("total_trades = 1"), mode, **options)
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "_write", fail_after_partial_write)
        staged.start(source.put(log[400:]).stream, AVAILABLE_NOW).wait()
    staged.start(source.stream, AVAILABLE_NOW).wait()
    assert_same_rows(staged.read(), expected_from_log("staged_candles", log))


def test_staged_candles_rewrite_only_current_hour_once_caught_up(folder):
    source = FileStreamSource(folder, schemas.CANDLES_LOG)
    staged = StagedCandles(folder)
    log = []

    def run_and_count_written_rows(*batch):
        existing_files = set(staged.read().inputFiles() if log else ())
        staged.start(source.put(list(batch)).stream, AVAILABLE_NOW).wait()
        log.extend(batch)
        return folder.spark.read.parquet(
            *set(staged.read().inputFiles()) - existing_files
        ).count()

    later_update = {"updated_at": at(2 * MINUTES_PER_DAY)}
    assert (
        run_and_count_written_rows(
            *(make_candle("A", minute, 1) for minute in range(0, 1380, 30))
        )
        == 46
    )
    assert run_and_count_written_rows(make_candle("A", 1380, 2)) == 47
    assert (
        run_and_count_written_rows(
            make_candle("A", 1380, 3, **later_update), make_candle("A", 1381, 4)
        )
        == 2
    )
    null_window_candle = make_candle("A", 0, 5, window_start=None)
    assert (
        run_and_count_written_rows(
            make_candle("A", 1439, 6),
            make_candle("A", MINUTES_PER_DAY, 7),
            null_window_candle,
        )
        == 5
    )
    assert (
        run_and_count_written_rows(
            make_candle("A", 90, 8, **later_update), null_window_candle
        )
        == 50
    )
    assert_same_rows(staged.read(), expected_from_log("staged_candles", log))


def test_signals_reflect_corrections_regardless_of_age(spark, folder):
    today = 9 * MINUTES_PER_DAY
    batches = [
        [
            make_candle("A", 0, 50),
            make_candle("A", 3000, 20),
            make_candle("A", today + 2, 30),
        ]
        + [make_candle("B", 1439, 1), make_candle("B", today + 9, 2, window_end=None)],
        [make_candle("A", 3000, None, updated_at=at(today))],
        [make_candle("C", today + 9, 7)],
    ]
    signals, log = LiveSignals(folder), []
    source = FileStreamSource(folder, schemas.CANDLES_LOG)
    for batch in batches:
        signals.start(source.put(batch).stream, AVAILABLE_NOW).wait()
        log += batch
        assert_same_rows(
            signals.current(), expected_from_log("stream_live_signals", log)
        )
    signals.advance(rows.create_df(spark, schemas.CANDLES_LOG, batches[2]), batch_id=2)
    assert_same_rows(signals.current(), expected_from_log("stream_live_signals", log))
    assert rows.values(signals.emitted.read(), "symbol") == [*"AABBC"]


def test_rows_written_per_signal_batch_do_not_grow_with_history(spark, folder):
    signals = LiveSignals(folder)
    log = []
    written_row_counts = []
    for batch_id in range(10):
        batch = [
            make_candle(symbol, 3 * batch_id * MINUTES_PER_DAY + 600, batch_id)
            for symbol in "AB"
        ]
        batch += [] if batch_id else [make_candle("SILENT", 5, 1)]
        log += batch
        existing_files = set(Path(folder.path).rglob("*.parquet"))
        signals.advance(rows.create_df(spark, schemas.CANDLES_LOG, batch), batch_id)
        new_files = set(Path(folder.path).rglob("*.parquet")) - existing_files
        written_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in new_files)
        )
    assert max(written_row_counts[3:]) <= written_row_counts[2]
    assert_same_rows(signals.current(), expected_from_log("stream_live_signals", log))
