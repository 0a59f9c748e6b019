WITH history AS (
    SELECT
        *,
        [
            lag(daily_close, 1) OVER days, lag(daily_close, 7) OVER days,
            lag(daily_close, 30) OVER days
        ] AS past,
        stddev_samp(daily_close) OVER (days ROWS 29 PRECEDING) AS risk_interday_volatility,
        avg(intraday_volatility) OVER (days ROWS 29 PRECEDING) AS risk_intraday_volatility,
        avg(daily_volume) OVER (days ROWS 6 PRECEDING) AS liquidity_avg_volume_7d
    FROM ${daily_candles}
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT
    daily_candle_id, symbol, base_asset_name, sector, trade_date,
    daily_open, daily_close, daily_high, daily_low, daily_volume, daily_trades,
    if(past[1] > 0, (daily_close - past[1]) / past[1], NULL) AS return_1d,
    if(past[2] > 0, (daily_close - past[2]) / past[2], NULL) AS return_7d,
    if(past[3] > 0, (daily_close - past[3]) / past[3], NULL) AS return_30d,
    risk_interday_volatility, risk_intraday_volatility, liquidity_avg_volume_7d
FROM history
JOIN symbol_listings ON symbol = symbol_code
