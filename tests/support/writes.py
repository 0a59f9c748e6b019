"""Measure a job's shuffles and rows written, using its physical plans and Parquet output files."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.compare import get_physical_plan

MINUTE_MODELS = ("continuous_candles", "technical_indicators", "technical_analysis")


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)$", get_physical_plan(df), re.MULTILINE
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a small DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    return sum(
        map(
            int,
            re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", get_physical_plan(df)),
        )
    )


class WriteRecorder:
    """Record ``rows`` written and ``shuffles`` that include ``candle_id`` for each minute model.

    Recording starts on construction. Staging writes count towards their target table.
    """

    def __init__(self, monkeypatch):
        self.rows = dict.fromkeys(MINUTE_MODELS, 0)
        self.shuffles = dict.fromkeys(MINUTE_MODELS, 0)
        original_write = DataFrameWriter.parquet

        def write_and_record(writer, path, **options):
            name = Path(path).stem
            if name not in MINUTE_MODELS:
                return original_write(writer, path, **options)
            self.shuffles[name] += count_shuffles_with_column(writer._df, "candle_id")
            existing_files = set(Path(path).rglob("*.parquet"))
            original_write(writer, path, **options)
            new_files = set(Path(path).rglob("*.parquet")) - existing_files
            self.rows[name] += sum(
                pq.read_metadata(file).num_rows for file in new_files
            )

        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
