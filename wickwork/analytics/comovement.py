"""Group symbols whose daily returns are correlated.

Each pair has its own set of common days, so no exact filter can prune candidate pairs. Instead,
correlations are computed as matrix products over block pairs of bounded size. Symbol pairs are
never materialized as rows: each block pair returns one row per symbol, with its link count and
the smallest symbol in its local connected component.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.components import connected_components
from wickwork.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

MIN_COMMON_DAYS = 20
MIN_CORRELATION = 0.85
SYMBOLS_PER_BLOCK = 1_000

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-6
_MAX_VALUES_PER_BATCH = 1 << 20


def find_comovement_groups(
    performance_df: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    min_correlation: float = MIN_CORRELATION,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol with its ``links`` count and its group's smallest symbol and size."""
    return_expr = (
        "nvl2(return_1d, struct(unix_date(date(trade_date)) AS day, return_1d), NULL)"
    )
    series_df = performance_df.groupBy("symbol").agg(
        F.expr(f"collect_list({return_expr}) AS dated")
    )
    series_df = series_df.selectExpr(
        "symbol", "dated.day AS days", "dated.return_1d AS returns"
    )
    series_df = materialize(series_df, "returns")
    num_blocks = math.ceil(series_df.count() / symbols_per_block) or 1

    def find_links(
        block_pair: tuple[int, int], series_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _link_block_pair(block_pair, series_pdf, min_days, min_correlation)

    edges_df = (
        series_df.where(
            f"size(days) >= {min_days} AND array_min(returns) < array_max(returns)"
        )
        .selectExpr("*", f"pmod(xxhash64(symbol), {num_blocks}) AS block")
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS lower", "greatest(block, partner) AS upper"
        )
        # Block pairs are small but compute-heavy, so AQE must not coalesce partitions by size.
        .repartition(
            min(num_blocks**2, get_shuffle_partitions(series_df.sparkSession)),
            "lower",
            "upper",
        )
        .groupBy("lower", "upper")
        .applyInPandas(find_links, "node string, other string, links long")
    )
    edges_df = materialize(edges_df, "links")
    link_counts_df = edges_df.groupBy("node").agg(F.expr("sum(links) AS links"))
    members_df = (
        series_df.selectExpr("symbol AS node")
        .join(connected_components(edges_df), "node", "left")
        .join(link_counts_df, "node", "left")
        .selectExpr(
            "node AS symbol", "coalesce(component, node) AS group_symbol", "links"
        )
    )
    group_sizes_df = members_df.groupBy("group_symbol").agg(
        F.expr("count(*) AS group_size")
    )
    return members_df.join(group_sizes_df, "group_symbol").selectExpr(
        "symbol", "group_symbol", "group_size", "coalesce(links, 0) AS links"
    )


def _link_block_pair(
    block_pair: tuple[int, int],
    series_pdf: pd.DataFrame,
    min_days: int,
    min_correlation: float,
) -> pd.DataFrame:
    """Link correlated symbols across two blocks, or within a block paired with itself."""
    series_pdf = series_pdf.sort_values("symbol")
    days, day_indices = np.unique(
        np.concatenate(series_pdf.days.tolist()), return_inverse=True
    )
    returns = np.full((len(series_pdf), len(days)), np.nan)
    symbol_indices = np.repeat(np.arange(len(series_pdf)), series_pdf.days.map(len))
    returns[symbol_indices, day_indices] = np.concatenate(series_pdf.returns.tolist())

    lower_indices, upper_indices = (
        np.flatnonzero(series_pdf.block == block) for block in block_pair
    )
    correlations = _correlation_matrix(
        returns[lower_indices], returns[upper_indices], min_days
    )
    adjacency = np.zeros((len(series_pdf), len(series_pdf)), bool)
    adjacency[np.ix_(lower_indices, upper_indices)] = correlations >= min_correlation
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    symbols = series_pdf.symbol.to_numpy()
    edges = {
        "node": symbols,
        "other": symbols[_label_connected_components(adjacency)],
        "links": adjacency.sum(axis=1),
    }
    return pd.DataFrame(edges)[edges["links"] > 0]


def _correlation_matrix(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> np.ndarray:
    """Compute Pearson's r for all left/right row pairs on their common days, or NaN if too few."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.where(np.isfinite(side), side - np.nanmedian(side, axis=1, keepdims=True), 0)
        for side in (left, right)
    )
    num_days = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = x**2 @ right_mask.T
    sum_sq_y = left_mask @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / num_days
        sq_dev_y = sum_sq_y - sum_y**2 / num_days
        correlations = (x @ y.T - sum_x * sum_y / num_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    unstable_pairs = np.argwhere(is_unstable & (num_days >= min_days))
    for batch in np.array_split(
        unstable_pairs, len(unstable_pairs) * left.shape[1] // _MAX_VALUES_PER_BATCH + 1
    ):
        correlations[*batch.T] = _rowwise_correlations(
            left[batch[:, 0]], right[batch[:, 1]]
        )
    return np.where(num_days >= min_days, correlations, np.nan)


def _rowwise_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Pearson's r for corresponding left and right rows, centred on their common days."""
    pairs = np.where(np.isfinite(left) & np.isfinite(right), [left, right], np.nan)
    pairs -= np.nanmin(pairs, axis=2, keepdims=True)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
