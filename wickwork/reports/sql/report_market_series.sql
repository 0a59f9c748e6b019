SELECT
    window_start,
    row_number() OVER (ORDER BY window_start) AS point_no,
    leader_dominance_pct * 100 AS dominance_percent,
    market_breadth_pct * 100 AS breadth_percent,
    total_market_volume
FROM ${market_breadth}
WHERE window_start BETWEEN '2025-04-04 11:00:00' AND '2025-04-04 12:00:00'
