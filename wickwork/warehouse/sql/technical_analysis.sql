SELECT
    candle_id, symbol, base_asset_name, quote_asset, exchange, sector,
    trade_date, window_start, window_end,
    open_price, highest_price, lowest_price, close_price, trade_volume, total_trades,
    is_gap_filled, sma_5, sma_20, rsi_14,
    CASE
        WHEN 30 - rsi_14 > 1e-9 * 30 THEN 'oversold'
        WHEN rsi_14 - 70 > 1e-9 * rsi_14 THEN 'overbought'
        ELSE 'neutral'
    END AS signal_rsi,
    if(
        abs(sma_5 - sma_20) > 1e-9 * greatest(abs(sma_5), abs(sma_20)),
        if(sma_5 > sma_20, 'uptrend', 'downtrend'),
        'neutral'
    ) AS trend_direction,
    CASE trend_direction || ' ' || signal_rsi
        WHEN 'uptrend oversold' THEN 'strong_buy'
        WHEN 'downtrend overbought' THEN 'strong_sell'
        ELSE 'hold'
    END AS trade_recommendation
FROM ${technical_indicators}
LEFT JOIN symbol_listings ON symbol = symbol_code
