SELECT
    md5(symbol || '-' || trade_date::VARCHAR) AS daily_candle_id,
    symbol,
    trade_date,
    first(open_price ORDER BY window_start) AS daily_open,
    max(highest_price) AS daily_high,
    min(lowest_price) AS daily_low,
    last(close_price ORDER BY window_start) AS daily_close,
    sum(trade_volume) AS daily_volume,
    sum(total_trades)::BIGINT AS daily_trades,
    if(daily_low > 0, (daily_high - daily_low) / daily_low, 0) AS intraday_volatility
FROM ${continuous_candles}
GROUP BY symbol, trade_date
