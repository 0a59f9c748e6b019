"""Storage locations, keys and dependencies of the eight warehouse models."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.rows import union_by_name
from wickwork.sources.candle_log import CandleLog, CandleStore
from wickwork.sources.files import Location
from wickwork.sources.layers import FolderLayer
from wickwork.sources.names import publish_view
from wickwork.sources.tables import DailyTable, ParquetTable, SeriesTable
from wickwork.warehouse import bronze, gold, silver
from wickwork.warehouse.ledger import compute_fingerprint

_SORT_COLUMNS = ("symbol", "window_start")
_TIME_COLUMNS = ("window_start", "start_time", "trade_date")
_RAW_TABLE_NAMES = ("candles_log", "symbol_listings", "candles_latest")
_VIEWS = (
    ("raw", "candles_latest", bronze.candles_latest_view),
    ("bronze", "staged_candles", bronze.staged_candles_view),
)


@dataclass(frozen=True)
class Model:
    """A model definition. ``key`` is the primary key; ``control`` is summed to compare builds.

    A model with ``sort_by`` is partitioned by day, with each file sorted by those columns.
    """

    name: str
    layer: str
    key: str
    control: str | None
    sort_by: Sequence[str] = ()


MODELS = {
    model.name: model
    for model in (
        Model("staged_candles", "bronze", "candle_id", "close_price"),
        Model(
            "continuous_candles", "silver", "candle_id", "close_price", _SORT_COLUMNS
        ),
        Model("technical_indicators", "silver", "candle_id", "rsi_14", _SORT_COLUMNS),
        Model("daily_candles", "silver", "daily_candle_id", "daily_close", ["symbol"]),
        Model("dim_symbols", "gold", "symbol_id", None),
        Model("technical_analysis", "gold", "candle_id", "sma_20", _SORT_COLUMNS),
        Model(
            "market_breadth",
            "gold",
            "window_start",
            "total_market_volume",
            ["window_start"],
        ),
        Model(
            "periodic_performance",
            "gold",
            "daily_candle_id",
            "liquidity_avg_volume_7d",
            ["symbol"],
        ),
    )
}
# The stored models in dependency order. Models within a stage are independent of each other.
STAGES = (
    ("continuous_candles", "technical_indicators", "daily_candles", "dim_symbols"),
    ("technical_analysis", "market_breadth", "periodic_performance"),
)
STORED_MODELS = tuple(name for stage in STAGES for name in stage)
GOLD_MODELS = tuple(name for name, model in MODELS.items() if model.layer == "gold")


def group_by_stage(models: Collection[str]) -> list[list[str]]:
    """Group the selected models by stage, in dependency order."""
    if unknown := set(models) - set(STORED_MODELS):
        raise ValueError(
            f"{sorted(unknown)} are not among the stored models {STORED_MODELS}"
        )
    return [[name for name in stage if name in models] for stage in STAGES]


@dataclass(frozen=True)
class ModelPlans:
    """Builds silver and gold query plans from the minute runs and the symbol dimension."""

    runs: DataFrame
    symbols: DataFrame | None
    leader: str = gold.MARKET_LEADER

    def build(self, name: str) -> DataFrame:
        match name:
            case "continuous_candles":
                return silver.continuous_candles(self.runs)
            case "technical_indicators":
                return silver.technical_indicators(self.runs)
            case "daily_candles":
                return silver.daily_candles(self.runs)
            case "dim_symbols" if self.symbols is not None:
                return self.symbols
            case "technical_analysis":
                symbols = broadcast_if_small(self.build("dim_symbols"))
                return gold.technical_analysis(
                    self.build("technical_indicators"), symbols
                )
            case "market_breadth":
                return gold.market_breadth(
                    self.build("technical_indicators"), self.leader
                )
            case "periodic_performance":
                daily = self.build("daily_candles")
                return gold.periodic_performance(daily, self.build("dim_symbols"))
        raise ValueError(f"{name} can't be built from the given inputs")


@dataclass(frozen=True)
class Warehouse:
    """A warehouse directory with one subdirectory per layer, each holding one table per model.

    If ``catalog_prefix`` is set, even to an empty string, each table is available in SQL as
    ``PREFIXlayer.table``.
    """

    location: Location
    leader: str = gold.MARKET_LEADER
    outside_log: CandleStore | None = None
    catalog_prefix: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @property
    def log(self) -> CandleStore:
        """The raw candle log, stored in the raw layer unless an external store is configured."""
        name = self.catalog_name("raw", "candles_log")
        return self.outside_log or CandleLog(
            self.location / "raw" / "candles_log", name
        )

    @property
    def listings(self) -> ParquetTable:
        name = self.catalog_name("raw", "symbol_listings")
        return ParquetTable(
            self.location / "raw" / "symbol_listings", catalog_name=name
        )

    @property
    def refresh_mark(self) -> Location:
        """A marker file that every rebuild rewrites to invalidate incremental update state."""
        return self.location / "last_refresh"

    @property
    def check_results(self) -> ParquetTable:
        """The results of the latest data-quality checks."""
        return ParquetTable(self.location / "check_results")

    def layer(self, name: str) -> FolderLayer:
        return FolderLayer(self.location, name)

    def table(self, name: str) -> ParquetTable:
        model = MODELS[name]
        location = self.location / model.layer / name
        catalog_name = self.catalog_name(model.layer, name)
        if model.sort_by:
            table_cls = SeriesTable if model.sort_by == _SORT_COLUMNS else DailyTable
            return table_cls(
                location,
                sort_by=model.sort_by,
                catalog_name=catalog_name,
                key=[model.key],
            )
        return ParquetTable(location, catalog_name=catalog_name)

    def read(self, name: str) -> DataFrame:
        """Read a model's current rows from its stored table or the bronze view over the log."""
        is_view = name == "staged_candles"
        return (
            bronze.staged_candles(self.log.read())
            if is_view
            else self.table(name).read()
        )

    def catalog_name(self, layer: str, table: str) -> str | None:
        return (
            None
            if self.catalog_prefix is None
            else f"{self.catalog_prefix}{layer}.{table}"
        )

    def publish(self) -> Self:
        """Register the existing tables, and the views over a file-based log, in the catalog.

        This is idempotent. Subsequent writes keep each table's catalog entry up to date.
        """
        for table in (self.listings, *map(self.table, STORED_MODELS)):
            if table.exists():
                table.publish()
        log = self.log
        if isinstance(log, CandleLog) and log.catalog_name:
            log.create().table.publish()
            for layer, name, build_view in _VIEWS:
                publish_view(
                    self.spark,
                    self.catalog_name(layer, name),
                    build_view(log.catalog_name),
                )
        return self

    def load_listings(self, listings: DataFrame) -> DataFrame:
        """Overwrite the symbol listings in the raw layer and read them back."""
        return self.listings.overwrite(listings).read()

    def store_symbols(self, listings: DataFrame) -> Self:
        """Overwrite the symbol listings and dimension, unless the dimension is unchanged."""
        stored = self.symbols()
        if stored is None or compute_fingerprint(stored) != compute_fingerprint(
            gold.dim_symbols(listings)
        ):
            self.table("dim_symbols").overwrite(
                gold.dim_symbols(self.load_listings(listings))
            )
        return self

    def symbols(self) -> DataFrame | None:
        """Return the symbol dimension, or None if it has not been stored."""
        table = self.table("dim_symbols")
        return table.read() if table.exists() else None


def describe(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``control_sum`` of each model, including empty ones."""

    def select_control_values(model: Model) -> DataFrame:
        label_exprs = f"'{model.layer}' AS layer", f"'{model.name}' AS model"
        control_expr = f"double({model.control or 'NULL'}) AS control"
        return models[model.name].selectExpr(
            *label_exprs, control_expr, "true AS is_row"
        )

    definitions = [MODELS[name] for name in models]
    control_df = union_by_name(map(select_control_values, definitions))
    values_sql = ", ".join(
        f"('{model.layer}', '{model.name}')" for model in definitions
    )
    return (
        union_by_name(
            [
                control_df,
                control_df.sparkSession.sql(
                    f"VALUES {values_sql} AS described(layer, model)"
                ),
            ]
        )
        .groupBy("layer", "model")
        .agg(
            F.expr("count(is_row) AS row_count"), F.expr("sum(control) AS control_sum")
        )
    )


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the view flag, row count, control sum and latest timestamp of each catalog entry."""
    spark = warehouse.spark

    def describe_table(layer: str, table: str, control_column: str | None) -> DataFrame:
        name = warehouse.catalog_name(layer, table)
        df = spark.table(name)
        time_column = next(
            (column for column in _TIME_COLUMNS if column in df.columns), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{spark.catalog.getTable(name).tableType == 'VIEW'} AS is_view",
            "count(*) AS row_count",
            f"sum(double({control_column or 'NULL'})) AS control_sum",
            f"max(CAST({time_column} AS timestamp_ntz)) AS newest_time",
        )

    raw_summaries = [describe_table("raw", table, None) for table in _RAW_TABLE_NAMES]
    return union_by_name(
        [
            *raw_summaries,
            *(describe_table(m.layer, m.name, m.control) for m in MODELS.values()),
        ]
    )
