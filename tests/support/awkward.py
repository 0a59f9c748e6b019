"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, and the malformed messages and records are intentional.
Events cluster around midnight because that is the chunk boundary for time series.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import rows, wire
from wickwork.functions.clock import MILLISECOND, MINUTE, SECOND
from wickwork.sources.dataset import TABLE_SCHEMAS

SYMBOLS = ["ORVUDL", "AAA", "aaa", "AAA ", "星/%=", ""]
# Symbols that are unsafe as partition directory names or could be inferred as numeric on read.
TRADED_SYMBOLS = [*SYMBOLS, "__HIVE_DEFAULT_PARTITION__", "007", "7", "long" * 80]
SESSIONS = [
    datetime(2025, 3, 2),
    datetime(2025, 3, 9, 2),
    datetime(2025, 3, 20),
    datetime(2025, 4, 3),
    datetime(2025, 4, 4),
    datetime(2025, 4, 4, 11, 30),
]
MIDNIGHT = datetime(2025, 3, 9)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "trade_messages": _generate_messages(rng),
        "trade_frames": _frames(rng),
        "schema_versions": _generate_schema_versions(),
        "trade_archive": _generate_archive_trades(rng),
        "candles_log": generate_candle_log(rng, SESSIONS, per_session=250),
        "symbol_listings": _generate_listings(),
        "metric_samples": metric_samples(rng),
        "stream_progress": _generate_progress_reports(rng),
        "bean_readings": _generate_mbean_readings(rng),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            rows.table(TABLE_SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_candle_log(
    rng: random.Random, sessions: list[datetime], per_session: int
) -> list[dict]:
    log = []
    for session in sessions:
        symbols = rng.sample(SYMBOLS, 3) + SYMBOLS[:1]
        for _ in range(per_session):
            start = session + rng.randint(-30, 30) * MINUTE
            start += rng.choices([0, 1, 30_000], [30, 1, 1])[0] * MILLISECOND
            prices = rng.choices(
                [0.0, 9.9, 10.0, 10.1, 10.3, 11.7], [1, 9, 9, 9, 9, 4], k=4
            )
            candle = dict(zip(("open", "high", "low", "close"), prices)) | {
                "batch_id": rng.randint(-1, 2),
                "symbol": rng.choice(symbols),
                "window_start": start,
                "window_end": start + MINUTE,
                "volume": rng.choice([-0.25, 0.0, 1.5, 40.0]),
                "num_trades": rng.randint(0, 3),
                "updated_at": start + rng.choice([1, 1, 1, 2, 20 * 24 * 60]) * MINUTE,
            }
            log.append(
                {name: value for name, value in candle.items() if rng.random() > 0.06}
            )
    return log + log[:1] * (len(log) // 2)


def _generate_listings() -> list[dict]:
    return [
        rows.listing(
            "ORVUDL", base_asset_name='The "leader", again\r\nand\\', exchange=""
        ),
        rows.listing("AAA", sector=None, quote_asset=" padded "),
        rows.listing("AAA ", sector="null", exchange="#\n"),
        rows.listing("星/%=", sector=None),
        rows.listing("IDLE"),
    ]


def _random_trade_time(rng: random.Random, base_time: datetime = MIDNIGHT) -> datetime:
    return base_time + rng.randint(-60, 60) * 5 * SECOND


def _random_delay(rng: random.Random) -> float:
    return rng.choices([0, 0.25, -3, 55, 60, 120, 4000], [9, 9, 1, 1, 1, 1, 1])[0]


def _generate_archive_trades(rng: random.Random) -> list[dict]:
    trades = [
        rows.make_trade(
            rng.choice(TRADED_SYMBOLS),
            _random_trade_time(rng, rng.choice(SESSIONS[1::2])),
            price=rng.choice([0.0, 9.5, 10.0, 12.25]),
            delay=_random_delay(rng),
            quantity=rng.randint(0, 50) / 4,
        )
        for _ in range(1500)
    ]
    future_dated_trade = rows.make_trade(
        "AAA", SESSIONS[3] + 3 * MINUTE, 10.0, delay=-200
    )
    return [*trades, *trades[:1] * 700, future_dated_trade]


def _generate_messages(rng: random.Random) -> list[dict]:
    overrides = [
        *({key: value} for key in "espqTt" for value in (..., None, [1], True)),
        *(
            {"p": text}
            for text in ("1e3", "+.5", "-2.", "7d", " 1", "NaN", "1e999", "", 3, 2.5e-7)
        ),
        *(
            {"T": value}
            for value in ("1741478400000", -1, 1741478400000000, 1741478400000.5)
        ),
        *({"t": value} for value in ("7", 7.5, 2**63, -(2**63))),
        {"e": "Trade"},
        {"s": 12},
        {"extra": {"e": "kline", "p": ["x"] * 50}},
    ]
    messages = []
    for index in range(600):
        time = _random_trade_time(rng)
        valid_fields = {
            "s": rng.choice(TRADED_SYMBOLS),
            "t": rng.randint(1, 25),
            "T": rows.to_epoch_millis(time),
        }
        valid_fields |= {"p": f"{rng.uniform(9, 11):.2f}", "q": f"{rng.random():.3f}"}
        text = rows.payload(
            **valid_fields | (overrides[index] if index < len(overrides) else {})
        )
        messages.append(
            (text, time + timedelta(seconds=_random_delay(rng), microseconds=index % 2))
        )
    valid_json = rows.payload(T=rows.to_epoch_millis(MIDNIGHT))
    edge_cases = [
        None,
        "",
        " ",
        "pong",
        "null",
        "{}",
        valid_json[:-1],
        f"[{valid_json}]",
        f" {valid_json}\n",
    ]
    edge_cases += [
        valid_json + "x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
    ]
    messages += [(text, MIDNIGHT) for text in edge_cases]
    return [
        rows.make_message(n, *message, feed=rng.choice("fg"))
        for n, message in enumerate(messages)
    ]


def _generate_schema_versions() -> list[dict]:
    v1_fields = wire.TRADE_FIELDS | {"trade_id": "long", "buyer_is_maker": "boolean"}
    v2_fields = wire.TRADE_FIELDS | {
        "venue": ["string", "null"],
        "trade_id": ["null", "long"],
    }
    versions = [
        ("trades-value", 1, 11, v1_fields),
        ("trades-value", 2, 14, v2_fields),
        ("trades-value", 3, 11, v1_fields),
        ("trades-value", 4, 300, wire.TRADE_FIELDS),
        ("heartbeats-value", 9, 17, {"sender": "string"}),
    ]
    columns = TABLE_SCHEMAS["schema_versions"].names
    return [
        dict(zip(columns, (*version, wire.schema_text(fields))))
        for *version, fields in versions
    ]


def _frames(rng: random.Random) -> list[dict]:
    suffixes = [
        b"",
        b"\x54\x01",
        b"\x54\x07",
        b"\x02\x00",
        b"\x00\x02x\x02\x80\x01",
        b"\x04",
    ]
    frames = []
    for offset in rng.sample(range(65_000, 66_000), 800):
        time = _random_trade_time(rng)
        symbol = rng.choice(TRADED_SYMBOLS)
        body = wire.encode_trade_body(symbol, time, rng.uniform(9, 11), rng.random())
        header = wire.encode_header(rng.choice([11, 14, 300, 17, 2**32 - 1]))
        value = header + body + rng.choice(suffixes)
        corrupt_values = [
            None,
            value[: rng.randrange(7)],
            value[: rng.randrange(len(value))],
            b"\x01" + value[1:],
            wire.encode_header()
            + b"\x02\xff"
            + wire.encode_trade_body("", time, 1.0)[1:],
            wire.encode_header() + b"\x01" + body,
            wire.encode_header()
            + body[:-6]
            + wire.encode_long(rows.to_epoch_millis(time) * 1000),
        ]
        value = rng.choice(corrupt_values) if rng.random() < 0.15 else value
        appended_at = time + timedelta(seconds=_random_delay(rng))
        key = rng.choices([symbol.encode(), None, b"\xff"], [20, 1, 1])[0]
        frames.append(
            rows.make_topic_record(offset, value, appended_at, offset % 7 // 6)
            | {"msg_key": key}
        )
    future_dated_value = wire.encode_header() + wire.encode_trade_body(
        "AAA", datetime(2026, 1, 1), 1.0
    )
    return [
        *frames,
        rows.make_topic_record(10**12, future_dated_value, MIDNIGHT - 9 * MINUTE),
    ]


def metric_samples(rng: random.Random) -> list[dict]:
    gauges = {
        "spark_streaming_input_rate": [0.0, 0.0, 0.5, 30.0],
        "spark_streaming_processing_rate": [0.0, 0.25, 30.0],
        "spark_streaming_latency": [900.0, 10_000.0, 25_000.0],
        "spark_streaming_other": [0.0, 1.0, 2.0],
        "jvm_memory_bytes_used": [40.0, 85.0, 95.0, 99.0],
        "jvm_memory_bytes_max": [100.0, 100.0, 100.0, -1.0],
        "kafka_topic_partitions": [2.0, 3.0],
        "kafka_consumergroup_lag": [-1.0, 0.0, 70.0],
    }
    counters = (
        "spark_streaming_state_rows_total",
        "spark_streaming_state_used_bytes",
        "jvm_gc_collection_seconds_sum",
        "kafka_topic_partition_current_offset",
        "kafka_consumergroup_current_offset",
    )
    watermark = {"label_metric": "eventTime-watermark"}
    labels_by_prefix = {
        "spark": [
            watermark | {"run_id": "r"},
            watermark | {"run_id": "r", "instance": "2"},
            {},
        ],
        "jvm": [
            {"area": "heap"},
            {"area": "heap", "instance": "2"},
            {"area": "nonheap"},
        ],
        "kafka": [
            {"topic": "t", "partition_no": "0", "consumergroup": "g"},
            {"topic": "t", "partition_no": "1", "consumergroup": "g"},
            {"topic": "__consumer_offsets"},
            {"instance": ""},
        ],
    }
    samples = []
    for site, metric in (
        (site, metric) for site in "ab" for metric in (*gauges, *counters)
    ):
        for series_labels in labels_by_prefix[metric.partition("_")[0]]:
            time, reading = MIDNIGHT - 25 * MINUTE, 0.0
            while time < MIDNIGHT + 25 * MINUTE:
                time += (
                    rng.choices([0, 20, 30, 60, 61, 400], [6, 40, 30, 8, 2, 1])[0]
                    * SECOND
                )
                if metric in counters:
                    reading = rng.choices([reading + rng.randint(0, 5), 1.0], [40, 1])[
                        0
                    ]
                elif rng.random() < 0.1:
                    reading = rng.choice(gauges[metric])
                reported_value = rng.choices(
                    [reading, None, math.nan, -math.inf], [60, 1, 1, 1]
                )[0]
                samples.append(
                    rows.sample(metric, time, reported_value, site, **series_labels)
                )
    sparse_samples = [
        rows.sample("up", MIDNIGHT + timedelta(hours=h), 1.0, "c") for h in (-7, 30)
    ]
    null_only_samples = [rows.sample("up", MIDNIGHT, None, "d")]
    return samples + samples[:1] * 2000 + sparse_samples + null_only_samples


def _generate_progress_reports(rng: random.Random) -> list[dict]:
    def generate_offsets() -> dict | None:
        choices = [5, 9, 10**12, None, "9", 7.5]
        partitions = {str(n): rng.choice(choices) for n in rng.sample(range(3), 2)}
        return rng.choice(
            [{"t": partitions, "T": {"0": rng.randint(0, 9)}}] * 5 + [None]
        )

    def generate_report() -> str:
        operator = {
            "numRowsTotal": 4,
            "memoryUsedBytes": 100,
            "numRowsDroppedByWatermark": 1,
        }
        fields = {
            "runId": rng.choice(["r", "r", "r", "R", 7]),
            "timestamp": rng.choice(["2025-03-09T02:30:00.125Z"] * 6 + ["soon", 5]),
            "inputRowsPerSecond": rng.choice([12.5, 3, 1e30, "4", None]),
            "processedRowsPerSecond": 0.1,
            "durationMs": rng.choice(
                [{"triggerExecution": 800}, {"TriggerExecution": 1}, 9]
            ),
            "eventTime": rng.choice([{"watermark": "2025-03-09T02:29:00.000Z"}, {}]),
            "stateOperators": rng.choice(
                [[], [operator], [operator, {"numRowsTotal": 2}], {}]
            ),
            "sources": [
                {"endOffset": generate_offsets(), "latestOffset": generate_offsets()}
                for _ in range(2)
            ],
        }
        return json.dumps(
            {key: value for key, value in fields.items() if rng.random() > 0.05}
        )

    reports = [generate_report() for _ in range(120)]
    reports += [*reports[:30], None, "[]", reports[0][:-9], reports[1] + "}"]
    return [
        {"site": rng.choice("ab"), "logged_at": MIDNIGHT, "report": text}
        for text in reports
    ]


def _generate_mbean_readings(rng: random.Random) -> list[dict]:
    names = [
        "r.inputRate-total",
        "r.InputRate-total",
        "r.processingRate-total, type=gauges",
        "r,s.latencyPeak",
        "r.states-rowsTotal",
        "r.states-usedBytes",
        "r.sink.rows\nwritten, type=gauges, x",
        "r..",
        "r.,latency",
        "r.",
        ".latency",
        "",
    ]
    beans = [
        f"metrics<name=spark.driver.spark.streaming.{name}><>Value" for name in names
    ]
    beans += [beans[0] + "\n", beans[0].replace("Value", "Count"), " " + beans[0]]
    target = {"site": "a", "instance": "host-1", "ts": MIDNIGHT}
    readings = [1.0, 1.0, None, math.nan]
    return [
        target | {"bean": bean, "reading": rng.choice(readings)} for bean in beans * 3
    ]
