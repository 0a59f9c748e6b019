SELECT
    md5(coalesce(symbol, '') || '-' || coalesce(window_start::VARCHAR, '')) AS candle_id,
    batch_id AS batch_number,
    symbol,
    window_start AS start_time,
    window_end AS end_time,
    open AS open_price,
    high AS highest_price,
    low AS lowest_price,
    close AS close_price,
    volume AS trade_volume,
    num_trades::BIGINT AS total_trades,
    updated_at AS last_updated
FROM candles_log
QUALIFY row_number() OVER (
    PARTITION BY symbol, window_start
    ORDER BY
        updated_at DESC NULLS FIRST, batch_id DESC NULLS FIRST, num_trades DESC NULLS FIRST,
        volume DESC NULLS FIRST, close DESC NULLS FIRST, high DESC NULLS FIRST,
        low DESC NULLS FIRST, open DESC NULLS FIRST, window_end DESC NULLS FIRST
) = 1
