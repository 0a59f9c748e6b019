import uuid
from contextlib import ExitStack
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, get_physical_plan
from wickwork import schemas
from wickwork.session import materialize, settings
from wickwork.sources import dataset
from wickwork.sources.candle_log import CandleLog, append_load
from wickwork.sources.csv_files import MalformedCsvError, read_csv, write_csv
from wickwork.sources.jdbc import JdbcTable
from wickwork.sources.layers import CatalogLayer, FolderLayer
from wickwork.sources.replay import replay
from wickwork.sources.tables import DailyTable, ParquetTable, SeriesTable
from wickwork.sources.topics import KafkaTopic, Subscription, from_kafka_columns
from wickwork.streaming.jobs import AVAILABLE_NOW, start_job
from wickwork.warehouse import export

DAY = date(2025, 3, 8)
NOTES_SCHEMA = "trade_date timestamp_ntz, id int, note string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    'q"u,o\\"te\\',
    "two\nlines",
    "cr\r\nlf\r",
    "#",
    '""',
    "null",
    "星",
]


@pytest.fixture
def layer(spark, folder):
    notes_df = spark.createDataFrame(
        [(rows.at(), 1, "a,\nb"), (rows.at(1440), 2, "c")], NOTES_SCHEMA
    )
    DailyTable(folder / "gold" / "dated").overwrite(notes_df)
    DailyTable(folder / "gold" / "later").overwrite(notes_df.filter("id = 2"))
    ParquetTable(folder / "gold" / "plain").overwrite(notes_df.drop("trade_date"))
    return FolderLayer(folder, "gold")


def test_merge_upserts_by_key_and_preserves_other_rows(spark, folder):
    first_day, second_day = rows.at(), rows.at(1440)
    table = DailyTable(folder, key=["id"])
    table.overwrite(
        spark.createDataFrame(
            [(first_day, 1, "old"), (first_day, 2, "old")], NOTES_SCHEMA
        )
    )
    updates_df = spark.createDataFrame(
        [(first_day, 2, "new"), (second_day, 3, "new")], NOTES_SCHEMA
    )
    table.merge(updates_df, [first_day.date(), second_day.date()])
    assert rows.values(table.read(), "id", "note") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_create_rejects_schema_mismatch(folder):
    table = ParquetTable(folder).create(schemas.CANDLES_LOG).create(schemas.CANDLES_LOG)
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="not struct<topic"):
        table.create(schemas.TRADE_FRAMES)


def test_table_rejects_mixed_batch_and_streaming_writes(spark, folder):
    source = ParquetTable(folder / "a").append(spark.range(3))
    sink = ParquetTable(folder / "b")
    start_job(
        folder, AVAILABLE_NOW, copy=sink.append_stream(source.read_stream())
    ).wait()
    with pytest.raises(ValueError, match="only its stream"):
        sink.append(spark.range(3))
    with pytest.raises(ValueError, match="would hide"):
        source.append_stream(sink.read_stream())


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_is_lossless(spark, folder, header):
    dst_gap_time = rows.at(1440 + 150, seconds=1e-6)
    original_df = spark.createDataFrame(
        [(text, 0.1 + 0.2, dst_gap_time, text) for text in EDGE_CASE_TEXTS],
        "first string, number double, time timestamp_ntz, last string",
    )
    write_csv(original_df, folder.path, header=header)
    restored_df = read_csv(spark, folder.path, original_df.schema, header=header)
    assert set(restored_df.collect()) == set(original_df.collect())


def test_read_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b'code,name\r\nA,"x, y"\r\nB,\r\n')
    schema = schemas.struct(code=schemas.STRING, name=schemas.STRING)
    df = read_csv(spark, str(tmp_path / "list.csv"), schema, header=True)
    assert df.collect() == [("A", "x, y"), ("B", None)]


@pytest.mark.parametrize("record", ["a,many", "a", "a,1,2"])
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(f"a,1\n{record}\n")
    with pytest.raises(MalformedCsvError, match="1 records"):
        read_csv(
            spark, str(tmp_path), schemas.struct(name=schemas.STRING, size=schemas.INT)
        )


def test_export_covers_one_day_and_is_idempotent(layer, folder):
    lake = folder / "lake"
    export.export_layer(layer, lake, date(2025, 3, 9))
    export.export_layer(layer, lake, DAY)
    summary_df = export.describe_snapshots(lake, export.export_layer(layer, lake, DAY))
    assert sorted(summary_df.collect()) == [
        ("dated", "dt=2025-03-08/gold/dated", True, 1, 3),
        ("plain", "dt=2025-03-08/gold/plain", False, 2, 2),
    ]
    assert (lake / "dt=2025-03-08/gold").folders() == ["dated", "plain"]
    assert (lake / "dt=2025-03-09/gold").folders() == ["dated", "later", "plain"]


def test_export_reports_failed_table_after_exporting_others(layer, folder):
    (folder / "gold" / "broken" / "stray").write_text("not a table")
    with pytest.raises(ExceptionGroup, match="not exported: broken"):
        export.export_layer(layer, folder / "lake", DAY)
    assert (folder / "lake/dt=2025-03-08/gold").folders() == ["dated", "plain"]
    with pytest.raises(FileNotFoundError, match="no silver layer"):
        export.export_layer(FolderLayer(folder, "silver"), folder / "lake", DAY)


def test_export_supports_catalog_database(spark, folder):
    layer = CatalogLayer(spark, f"gold_{uuid.uuid4().hex}")
    assert not layer.exists()
    spark.sql(f"CREATE DATABASE {layer.name}")
    spark.createDataFrame([(rows.at(90), 1, "a")], NOTES_SCHEMA).write.saveAsTable(
        f"{layer.name}.notes"
    )
    assert [snapshot.table for snapshot in export.export_layer(layer, folder, DAY)] == [
        "notes"
    ]


def test_jdbc_table_round_trips_rows_and_pushes_down_filters(spark, database_url):
    table = JdbcTable(spark, database_url, "log", schemas.CANDLES_LOG).create().create()
    candles = [rows.make_candle("星 ", 0, 0.1), rows.make_candle("B", 1, 2)]
    log_df = rows.create_df(spark, schemas.CANDLES_LOG, candles)
    assert_same_rows(table.append(log_df).read(), log_df)
    assert "GreaterThan(close,1.0)" in get_physical_plan(
        table.read().filter("close > 1")
    )


def test_kafka_topic_builds_options_and_maps_record_columns(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "trades", {"kafka.group.id": "candles"}
    )
    assert topic.source_options(Subscription("latest", 500)) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "candles",
    }
    assert topic.sink_options()["topic"] == "trades"
    kafka_df = spark.sql(
        "SELECT X'41' AS key, X'00' AS value, 'trades' AS topic, 1 AS partition, 5L AS offset,"
        " TIMESTAMP '2025-03-08 00:00:00Z' AS timestamp"
    )
    assert from_kafka_columns(kafka_df).first() == (
        "trades",
        1,
        5,
        rows.at(),
        b"A",
        b"\x00",
    )


def test_large_table_is_replayed_completely_and_in_order(
    folder, awkward_dir, monkeypatch
):
    location = dataset.get_table_location(folder.spark, awkward_dir, "trade_frames")
    cores = folder.spark.sparkContext.defaultParallelism
    monkeypatch.setattr(dataset, "STREAM_BYTES_PER_CORE", location.size() / cores / 4.5)
    batches = []

    def consume(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows.values(batch_df, "appended_at"))
        )
        start_job(folder, AVAILABLE_NOW, times=writer).wait()

    replay(awkward_dir, "trade_frames", "appended_at", folder, consume)
    assert len(batches) == 5
    assert sum(batches, []) == rows.values(
        folder.spark.read.parquet(location.path), "appended_at"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_settings_respect_user_config_and_are_reverted_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with settings(spark, {user_key: "1", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with settings(spark, {key: "5"}):
            stack.enter_context(settings(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def create_series_df(spark, note, **minutes_by_symbol):
    time_fields = "trade_date timestamp_ntz, window_start timestamp_ntz"
    return spark.createDataFrame(
        [
            (f"{s}{m}", s, rows.at(), rows.at(m), note)
            for s, minutes in minutes_by_symbol.items()
            for m in minutes
        ],
        f"id string, symbol string, {time_fields}, note string",
    )


@pytest.fixture
def series_table(spark, folder):
    table = SeriesTable(
        folder / "series", sort_by=["symbol", "window_start"], key=["id"]
    )
    return table.overwrite(create_series_df(spark, "old", A=range(5), B=[2]))


@pytest.mark.parametrize("minutes", [[1, 2], [4, 5], [1, 3], [1, 1, 3], []])
def test_series_merge_upserts_only_given_minutes(spark, series_table, minutes):
    series_table.merge(create_series_df(spark, "new", A=minutes), [DAY])
    expected = {f"A{m}": "old" for m in range(5)} | {f"A{m}": "new" for m in minutes}
    assert rows.values(series_table.read(), "id", "note") == [
        *expected.items(),
        ("B2", "old"),
    ]


def test_merge_retry_recovers_rows_lost_in_partial_write(
    spark, series_table, monkeypatch
):
    def fail_after_partial_write(table, df, mode, **options):
        if table != series_table:
            return original_write(table, df, mode, **options)
        original_write(table, df.filter("id IN ('A0', 'A3')"), mode, **options)
        raise OSError("the machine went down")

    updates_df = create_series_df(spark, "new", A=[2, 3, 4])
    original_write = ParquetTable._write
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_write", fail_after_partial_write)
        series_table.merge(updates_df, [DAY])
    expected_df = updates_df.union(create_series_df(spark, "old", A=[0, 1], B=[2]))
    assert_same_rows(series_table.merge(updates_df, [DAY]).read(), expected_df)


def test_stale_backup_does_not_block_rebuild_of_missing_table(spark, folder):
    table = SeriesTable(
        folder / "series", sort_by=["symbol", "window_start"], key=["id"]
    )
    table._kept.overwrite(table.in_folders(create_series_df(spark, "old", B=[2]), ()))
    (table._kept.location / "_ready").write_text("ready")
    updates_df = create_series_df(spark, "new", A=[1])
    assert_same_rows(table.rebuild_days(updates_df, [DAY]).read(), updates_df)


def create_parquet_load(spark, path, *candles_per_file):
    path.mkdir()
    for index, candles in enumerate(candles_per_file):
        pq.write_table(
            rows.table(schemas.CANDLES_LOG, candles), path / f"{index}.parquet"
        )
    return spark.read.schema(schemas.CANDLES_LOG).parquet(str(path))


def test_append_load_preserves_late_undated_and_duplicate_rows(spark, folder, tmp_path):
    timestamps = [None, rows.at(), rows.at(1440)]
    candles = [
        rows.make_candle("A", 0, 1, window_start=s, updated_at=u)
        for s in timestamps
        for u in timestamps
    ]
    load_df = create_parquet_load(spark, tmp_path / "load", 2 * candles)
    log = append_load(CandleLog(folder), load_df.limit(0))
    assert_same_rows(append_load(log, load_df).read(), load_df)


def test_append_load_consolidates_unsorted_input_into_few_files(
    spark, folder, tmp_path
):
    candles_per_file = [
        [rows.make_candle(symbol, day * 1440, 1) for day in range(3)]
        for symbol in "ABCD"
    ]
    load_df = create_parquet_load(spark, tmp_path / "load", *candles_per_file)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        log_df = append_load(CandleLog(folder), load_df).read()
    assert len(log_df.inputFiles()) == 3
    assert_same_rows(log_df, load_df)
