SELECT
    batch_id, symbol, window_start, window_end, open, high, low, close, volume,
    num_trades::BIGINT AS num_trades, updated_at
FROM candles_log
QUALIFY row_number() OVER (
    PARTITION BY batch_id, symbol, window_start
    ORDER BY
        updated_at DESC NULLS FIRST, num_trades DESC NULLS FIRST, volume DESC NULLS FIRST,
        close DESC NULLS FIRST, high DESC NULLS FIRST, low DESC NULLS FIRST,
        open DESC NULLS FIRST, window_end DESC NULLS FIRST
) = 1
