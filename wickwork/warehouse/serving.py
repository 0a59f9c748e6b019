"""Serving layer: the data marts that dashboards query.

Each mart is partitioned by day, so a single-day query lists only one directory. Files are sorted
by symbol and time, so readers can use Parquet statistics to skip pages of other symbols and hours.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.rows import union_by_name

MARTS = ("technical_analysis", "market_breadth", "periodic_performance")


def describe_days(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per mart and stored day. Metrics on missing columns are null."""

    def select_key_columns(name: str, df: DataFrame) -> DataFrame:
        key_columns = [
            c for c in ("trade_date", "symbol", "window_start") if c in df.columns
        ]
        return df.select(F.lit(name).alias("table_name"), *key_columns)

    return (
        union_by_name(select_key_columns(name, df) for name, df in marts.items())
        .groupBy("table_name", "trade_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("nullif(count(DISTINCT symbol), 0) AS symbol_count"),
            F.expr("min(window_start) AS first_minute"),
            F.expr("max(window_start) AS last_minute"),
        )
    )
