WITH analysis AS ${technical_analysis},
signals AS (
    SELECT *, unnest([5, 15, 60]) AS horizon_minutes
    FROM analysis
    WHERE NOT is_gap_filled AND close_price > 0
),
outcomes AS (
    SELECT
        signals.*,
        (later.close_price - signals.close_price) / signals.close_price AS forward_return
    FROM signals
    JOIN analysis AS later
        ON later.symbol = signals.symbol
        AND later.window_start = signals.window_start + to_minutes(horizon_minutes)
    WHERE later.close_price > 0
)
SELECT
    symbol, trade_recommendation, horizon_minutes,
    count(*) AS signals,
    count(*) FILTER (forward_return > 0) AS rises,
    count(*) FILTER (forward_return < 0) AS falls,
    avg(forward_return) AS mean_return,
    min(forward_return) AS worst_return,
    max(forward_return) AS best_return
FROM outcomes
GROUP BY symbol, trade_recommendation, horizon_minutes
