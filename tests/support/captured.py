"""Load dataset tables as plain Python values for computing expected results by brute force."""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq

from tests.support import wire
from wickwork.functions.avro import parse_schema
from wickwork.sources.registry import RecordSchema


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_trade_schemas(data_dir: str) -> list[RecordSchema]:
    """Return all versions of the trade schema, oldest first."""
    return sorted(
        RecordSchema(
            row["schema_version"], row["schema_no"], parse_schema(row["schema_text"])
        )
        for row in table(data_dir, "schema_versions")
        if row["subject"] == "trades-value"
    )


def trades(data_dir: str) -> list[dict]:
    """Return the decodable topic records, each merged with its decoded trade fields."""
    return [
        record | trade
        for record in table(data_dir, "trade_frames")
        if (trade := wire.decode_trade(record["msg_value"]))
    ]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups
