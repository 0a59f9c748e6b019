WITH minutes AS (
    SELECT
        *,
        count(*) FILTER (NOT is_gap_filled) OVER (PARTITION BY symbol ORDER BY window_start)
            AS gap_no,
        bool_and(is_gap_filled) OVER (PARTITION BY window_start) AS is_silent,
        window_start = max(window_start) OVER (PARTITION BY symbol) AS is_last
    FROM ${continuous_candles}
)
SELECT
    symbol,
    min(window_start) AS gap_start,
    max(window_end) AS gap_end,
    count(*) AS gap_minutes,
    max(close_price) AS carried_price,
    bool_or(is_last) AS still_open,
    count(*) FILTER (is_silent) AS market_silent_minutes
FROM minutes
WHERE is_gap_filled
GROUP BY symbol, gap_no
