"""Exponential smoothing over series of any length, without a sequential scan of each series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.rows import union_by_name

# Blocks are sized so that weights decay by this factor per block. Beyond _LOOKBACK_BLOCKS blocks,
# the weight underflows a double.
_DECAY_PER_BLOCK = 1e-66
_LOOKBACK_BLOCKS = 5


def compute_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_cols: Sequence[str],
    decay: float,
) -> DataFrame:
    """Replace ``value_cols`` with cumulative sums that decay by a factor of ``decay`` per step.

    ``step_col`` is a zero-based index within each series; rows with the same step get the same
    sums. The recurrence ``sum = decay * previous sum + value`` is unrolled within blocks of steps,
    and each block's total is carried over to later blocks until its weight underflows a double.
    """
    block_size = math.ceil(math.log(_DECAY_PER_BLOCK, decay))

    def build_weight_expr(steps: str) -> str:
        return f"pow({decay!r}D, {steps})"

    df = df.selectExpr(
        "*",
        f"{step_col} div {block_size} AS _block",
        f"{step_col} % {block_size} AS _place",
    )
    df = df.withColumns(
        {name: F.expr(f"{name} / {build_weight_expr('_place')}") for name in value_cols}
    )
    carryover_weight = build_weight_expr(f"_skipped * {block_size}")
    carryover = (
        df.groupBy("_block", *keys)
        .agg(
            *[
                F.expr(f"sum({name}) * {build_weight_expr(str(block_size))} AS {name}")
                for name in value_cols
            ]
        )
        .selectExpr("*", f"explode(sequence(0, {_LOOKBACK_BLOCKS - 1})) AS _skipped")
        .selectExpr(
            "_block + 1 + _skipped AS _block",
            *keys,
            *[f"{name} * {carryover_weight} AS {name}" for name in value_cols],
        )
    )
    cumulative_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first("_place")
    )
    return (
        union_by_name([df, carryover])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                * F.expr(build_weight_expr("_place"))
                for name in value_cols
            }
        )
        .filter("_place IS NOT NULL")
        .drop("_block", "_place")
    )
