"""Upsert the candle log stream into a table of the latest candle versions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import truncate_to_day
from wickwork.operators.ohlcv import CANDLE_INTERVAL
from wickwork.operators.rows import desc_nulls_first_order
from wickwork.sources.files import Location
from wickwork.sources.tables import Day, MinuteTable
from wickwork.streaming.jobs import TriggerInterval, Job, start_job
from wickwork.warehouse import bronze


@dataclass(frozen=True)
class StagedCandles:
    """A streaming upsert job that tolerates out-of-order and duplicate candle versions.

    Only affected days are rewritten. For a day the stream is tailing, only the current hour is.
    """

    location: Location

    @property
    def table(self) -> MinuteTable:
        table_dir = self.location / "candles"
        sort_columns = ["symbol", "start_time"]
        return MinuteTable(
            table_dir, sort_by=sort_columns, key=sort_columns[::-1], time="start_time"
        )

    def start(
        self, candle_log: DataFrame, interval: TriggerInterval = CANDLE_INTERVAL
    ) -> Job:
        self.table.create(_with_trade_date(bronze.staged_candles(candle_log)).schema)
        writer = candle_log.writeStream.foreachBatch(self.merge)
        return start_job(self.location / "checkpoint", interval, merge=writer)

    def read(self) -> DataFrame:
        return self.table.read().drop("trade_date")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch, keeping the latest version of each candle."""
        version_order = desc_nulls_first_order(
            map(bronze.COLUMN_RENAMES.get, bronze.VERSION_ORDER)
        )
        first_hours = (
            _get_first_hour_by_day(batch_df) if self.table.recover().days() else {}
        )
        self.table.merge_from(
            _with_trade_date(bronze.staged_candles(batch_df)),
            first_hours,
            prefer=version_order,
        )


def _get_first_hour_by_day(batch_df: DataFrame) -> dict[Day, int]:
    by_day = batch_df.groupBy(F.expr("date(window_start)"))
    return dict(by_day.agg(F.zeroifnull(F.min(F.hour("window_start")))).collect())


def _with_trade_date(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumn("trade_date", truncate_to_day("start_time"))
