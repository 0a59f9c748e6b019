WITH candles_log AS (
    SELECT
        0 AS batch_id,
        symbol,
        date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        first(price ORDER BY event_time, message_id) AS open,
        max(price) AS high,
        min(price) AS low,
        last(price ORDER BY event_time, message_id) AS close,
        sum(quantity) AS volume,
        count(*) AS num_trades,
        max(processing_time) AS updated_at
    FROM ${message_parse}
    GROUP BY symbol, window_start
)
SELECT
    symbol, window_start, sector, is_gap_filled, close_price, trade_volume, total_trades,
    sma_5, sma_20, rsi_14, signal_rsi, trend_direction, trade_recommendation
FROM ${technical_analysis}
