from itertools import combinations

import numpy as np
import pytest

from tests.support import captured, rows
from tests.support.compare import assert_rows, run_sql
from tests.support.rows import MINUTES_PER_DAY, at
from wickwork import schemas, sql
from wickwork.analytics import classifier, comovement, divergence, regimes, wilder
from wickwork.plans import analytics
from wickwork.warehouse import bronze, silver


def model(name, data_dir):
    return run_sql(sql.statement(name), data_dir).to_pylist()


def reference_wilder_rsi(candles):
    for series in captured.group_rows(candles, "symbol").values():
        series.sort(key=lambda candle: candle["window_start"])
        changes = np.diff([candle["close_price"] for candle in series])
        moves = np.stack([changes.clip(min=0), (-changes).clip(min=0)], axis=1)
        yield from series[:14]
        averages = None
        for candle, move in zip(series[14:], moves[13:]):
            averages = (
                moves[:14].mean(axis=0)
                if averages is None
                else (13 * averages + move) / 14
            )
            gain, loss = averages
            rsi = 100 * gain / (gain + loss) if loss else 100
            yield candle | {"avg_gain": gain, "avg_loss": loss, "rsi_wilder": rsi}


def reference_comovement_groups(performance):
    returns = {
        symbol: {
            row["trade_date"]: row["return_1d"]
            for row in symbol_rows
            if row["return_1d"] is not None
        }
        for (symbol,), symbol_rows in captured.group_rows(performance, "symbol").items()
    }
    degrees = dict.fromkeys(returns, 0)
    groups = {symbol: {symbol} for symbol in returns}
    for left, right in combinations(returns, 2):
        common_days = sorted(returns[left].keys() & returns[right].keys())
        pair = [
            [returns[symbol][day] for day in common_days] for symbol in (left, right)
        ]
        if (
            len(common_days) >= 20
            and np.ptp(pair, axis=1).all()
            and np.corrcoef(pair)[0, 1] >= 0.85
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        {
            "symbol": symbol,
            "group_symbol": min(members),
            "group_size": len(members),
            "links": degrees[symbol],
        }
        for symbol, members in groups.items()
    ]


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def compute_min_log_loss(features, labels):
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        weights += (
            np.linalg.pinv(design.T * (p * (1 - p)) @ design) @ design.T @ (labels - p)
        )
    return log_loss(labels, p)


def compute_inertia(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids(points, labels):
    return np.array([points[labels == n].mean(axis=0) for n in sorted(set(labels))])


def assert_regime_quality(regimes_pdf):
    points = regimes_pdf[list(regimes.FEATURES)].to_numpy()
    labels = regimes_pdf.regime.to_numpy()
    rng, inertias = np.random.default_rng(0), []
    for _ in range(200):
        trial_labels = assign_clusters(points, rng.choice(points, 5, replace=False))
        for _ in range(15):
            trial_labels = assign_clusters(
                points, compute_centroids(points, trial_labels)
            )
        inertias.append(compute_inertia(points, trial_labels))
    assert set(labels) == set(range(5))
    assert compute_inertia(points, labels) <= 1.25 * min(inertias) + 1e-20
    assert (
        assign_clusters(points, compute_centroids(points, labels)) == labels
    ).mean() >= 0.95


def test_wilder_rsi_matches_reference(spark, data_dir):
    base_query = f"FROM ({sql.statement('continuous_candles')}) WHERE NOT is_gap_filled"
    candles = run_sql(f"{base_query} AND close_price IS NOT NULL", data_dir).to_pylist()
    assert_rows(analytics.wilder_rsi(spark, data_dir), reference_wilder_rsi(candles))


def test_wilder_rsi_carries_avg_loss_across_days_of_flat_prices(spark):
    closes = [*np.random.default_rng(1).uniform(9, 11, 2500).tolist(), *[10.0] * 4000]
    log = [rows.make_candle("A", minute, close) for minute, close in enumerate(closes)]
    staged_df = bronze.staged_candles(rows.create_df(spark, schemas.CANDLES_LOG, log))
    expected = reference_wilder_rsi(
        candle | {"close_price": candle["close"]} for candle in log
    )
    assert_rows(
        wilder.compute_wilder_rsi(silver.minute_runs(silver.minute_grid(staged_df))),
        expected,
    )


def test_comovement_groups_match_pairwise_reference(spark, data_dir):
    expected = reference_comovement_groups(model("periodic_performance", data_dir))
    assert_rows(analytics.comovement_groups(spark, data_dir), expected)


def test_finds_transitive_and_dense_comovement_groups_across_blocks(spark):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(70, 40))
    transitive_group = [noise[start : start + 14].sum(axis=0) for start in range(20)]
    dense_group = [noise[40] + symbol_noise / 4 for symbol_noise in noise[41:61]]
    returns = np.array([*transitive_group, *dense_group, *noise[61:]])
    returns[rng.random(returns.shape) < 0.2] = np.nan
    # Both series vary overall but have zero variance on their overlapping days.
    flat_on_overlap = [
        [0.1] * 20 + [*rng.random(10) + 5] * 3,
        [0.1] * 20 + [np.nan] * 30 + [7.0] * 30,
    ]
    performance = [
        {
            "symbol": f"S{n}",
            "trade_date": at(day * MINUTES_PER_DAY),
            "return_1d": float(value),
        }
        | ({"return_1d": None} if np.isnan(value) else {})
        for n, symbol_returns in enumerate([*returns, *flat_on_overlap, [np.nan]])
        for day, value in enumerate(symbol_returns)
    ]
    performance_df = spark.createDataFrame(
        performance, "symbol string, trade_date timestamp_ntz, return_1d double"
    )
    expected = reference_comovement_groups(performance)
    assert max(row["group_size"] - row["links"] for row in expected) > 5
    assert_rows(
        comovement.find_comovement_groups(performance_df, symbols_per_block=8), expected
    )


def test_classifier_minimises_log_loss_without_label_leakage(spark):
    rng = np.random.default_rng(3)
    features = rng.uniform(-2, 2, (3000, 3))
    labels = rng.random(3000) < 1 / (1 + np.exp(-(features @ [1, -2, 0] + 0.5)))

    def fit_predict(labels):
        records = zip(range(3000), labels.tolist(), *features.T.tolist())
        examples_df = spark.createDataFrame(
            list(records), ["n", "went_up", *classifier.FEATURES]
        )
        result = classifier.forecast_moves(
            examples_df.selectExpr("*", "n < 2000 AS is_training")
        )
        return result, np.array(
            [p for _, p in rows.values(result.predictions, "n", "p_up")]
        )

    result, p_up = fit_predict(labels)
    min_loss = compute_min_log_loss(features[:2000], labels[:2000])
    assert log_loss(labels[:2000], p_up[:2000]) <= min_loss + 1e-5
    assert result.log_loss == pytest.approx(log_loss(labels[2000:], p_up[2000:]))
    assert result.log_loss < result.constant_log_loss - 0.2
    assert fit_predict(labels ^ (np.arange(3000) >= 2000))[1] == pytest.approx(p_up)


def test_single_class_training_set_yields_null_predictions(spark):
    columns = ["is_training", "went_up", *classifier.FEATURES]
    examples_df = spark.createDataFrame(
        [(up, up, 0.5, 1.0, 2.0) for up in (True, False)], columns
    )
    assert rows.values(classifier.forecast_moves(examples_df).predictions, "p_up") == [
        None,
        None,
    ]


def test_classifier_scores_every_example(spark, data_dir):
    examples_pdf = run_sql(sql.statement("move_examples"), data_dir).to_pandas()
    scored_pdf = analytics.next_move_classifier(spark, data_dir).toArrow().to_pandas()
    joined_pdf = examples_pdf.merge(scored_pdf)
    assert len(joined_pdf) == len(examples_pdf) == len(scored_pdf)
    training_pdf = joined_pdf[joined_pdf.is_training]
    labels = training_pdf.went_up.to_numpy()
    min_loss = compute_min_log_loss(training_pdf[list(classifier.FEATURES)], labels)
    assert log_loss(labels, training_pdf.p_up) <= min_loss + 1e-4


def test_regime_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    regimes_df = analytics.market_regimes(spark, data_dir)
    assert_rows(regimes_df.drop("regime"), model("symbol_hours", data_dir))
    assert_regime_quality(regimes_df.toArrow().to_pandas())


def test_regimes_split_dense_cluster_among_sparse_points(spark):
    rng = np.random.default_rng(4)
    grid_offsets = np.stack(np.meshgrid(*[np.arange(-2, 3)] * 3), axis=-1).reshape(
        -1, 3
    )
    points = np.vstack(
        [rng.uniform(0.501, 0.519, (6000, 3)), 0.51 + 0.02 * grid_offsets]
    )
    regimes_df = regimes.with_regimes(
        spark.createDataFrame(points.tolist(), regimes.FEATURES)
    )
    assert_regime_quality(regimes_df.toArrow().to_pandas())


def test_five_distinct_points_yield_five_regimes_despite_proximity_and_skew(spark):
    points = [(0.9, 0.5, 1.0)] * 300 + [(0.1 + n * 1e-6, 0.0, 0.05) for n in range(4)]
    regimes_df = regimes.with_regimes(spark.createDataFrame(points, regimes.FEATURES))
    assert rows.values(regimes_df.distinct(), "momentum", "regime") == [
        (point[0], regime) for regime, point in enumerate(sorted(set(points)))
    ]


def test_detects_bearish_rsi_divergence_across_midnight(spark):
    candles = [
        (-9, 10, 50),
        (-8, 12, 80),
        (-7, 10, 50),
        (1, 11, 50),
        (2, 13, 60),
        (3, 11, 50),
    ]
    candles_df = spark.createDataFrame(
        [("A", at(minute), float(close), float(rsi)) for minute, close, rsi in candles],
        "symbol string, window_start timestamp_ntz, close_price double, rsi_14 double",
    )
    expected = ("A", at(2), "bearish", 13, 60, at(-8), 12, 80, at(6))
    assert divergence.detect_rsi_divergence(candles_df).collect() == [expected]
