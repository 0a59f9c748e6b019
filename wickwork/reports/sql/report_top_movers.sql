WITH latest AS (SELECT * FROM ${periodic_performance} QUALIFY trade_date = max(trade_date) OVER ())
SELECT
    symbol,
    row_number() OVER (ORDER BY return_7d DESC NULLS FIRST, symbol) AS rank_no,
    trade_date,
    return_7d * 100 AS weekly_return_percent,
    return_30d * 100 AS monthly_return_percent,
    risk_intraday_volatility * 100 AS daily_volatility_percent
FROM latest
