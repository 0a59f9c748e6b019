SELECT
    trade_date,
    window_start,
    window_end,
    count(DISTINCT symbol) AS active_coins,
    sum(trade_volume * close_price) AS total_market_volume,
    sum(total_trades)::BIGINT AS total_market_trades,
    avg(rsi_14) AS avg_market_rsi,
    if(
        total_market_volume > 0,
        coalesce(sum(trade_volume * close_price) FILTER (symbol = 'ORVUDL'), 0)
            / total_market_volume,
        0
    ) AS leader_dominance_pct,
    count(*) FILTER (close_price - sma_20 > 1e-9 * greatest(abs(close_price), abs(sma_20)))
        / active_coins AS market_breadth_pct,
    CASE
        WHEN avg_market_rsi * (1 - 1e-9) > 70 THEN 'Extreme Greed'
        WHEN avg_market_rsi * (1 - 1e-9) > 60 THEN 'Greed'
        WHEN avg_market_rsi < 30 * (1 - 1e-9) THEN 'Extreme Fear'
        WHEN avg_market_rsi < 40 * (1 - 1e-9) THEN 'Fear'
        ELSE 'Neutral'
    END AS market_sentiment_state
FROM ${technical_indicators}
GROUP BY trade_date, window_start, window_end
