"""Small row-level operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its result.

    With a plain projection, the optimizer inlines the expression into every filter that it
    pushes down. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def desc_nulls_first_order(columns: Iterable[str]) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [F.desc_nulls_first(name) for name in columns]


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row per key by ``order_cols``, descending with nulls first.

    Each task discards its lower-ranked rows before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*desc_nulls_first_order(order_cols))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use all cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
