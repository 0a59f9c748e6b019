SELECT
    bar_minutes,
    symbol,
    time_bucket(to_minutes(bar_minutes), window_start) AS bar_start,
    first(open_price ORDER BY window_start) AS open,
    max(highest_price) AS high,
    min(lowest_price) AS low,
    last(close_price ORDER BY window_start) AS close,
    sum(trade_volume) AS volume,
    sum(total_trades)::BIGINT AS num_trades,
    count(*) FILTER (NOT is_gap_filled) AS real_minutes
FROM (SELECT *, unnest([5, 15, 60]) AS bar_minutes FROM ${continuous_candles})
GROUP BY bar_minutes, symbol, bar_start
