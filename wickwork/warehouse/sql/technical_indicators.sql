WITH changes AS (
    SELECT
        *,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_price,
        close_price - prev_price AS diff,
        CASE WHEN diff > 0 THEN diff ELSE 0 END AS gain,
        CASE WHEN diff < 0 THEN -diff ELSE 0 END AS loss
    FROM ${continuous_candles}
),
means AS (
    SELECT
        *,
        avg(close_price) OVER (series ROWS 4 PRECEDING) AS sma_5,
        avg(close_price) OVER (series ROWS 19 PRECEDING) AS sma_20,
        avg(gain) OVER (series ROWS 13 PRECEDING) AS avg_gain_14,
        avg(loss) OVER (series ROWS 13 PRECEDING) AS avg_loss_14
    FROM changes
    WINDOW series AS (PARTITION BY symbol ORDER BY window_start)
)
SELECT *, if(avg_loss_14 = 0, 100, 100 - 100 / (1 + avg_gain_14 / avg_loss_14)) AS rsi_14
FROM means
