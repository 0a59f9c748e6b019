WITH numbered AS (
    SELECT feed, symbol, trade_no, epoch_ms(min(millis)) AS event_time
    FROM ${classified_messages}
    WHERE reason IS NULL AND trade_no IS NOT NULL
    GROUP BY feed, symbol, trade_no
),
neighbours AS (
    SELECT *, lag(trade_no) OVER series AS earlier, lag(event_time) OVER series AS traded_before
    FROM numbered
    WINDOW series AS (PARTITION BY feed, symbol ORDER BY trade_no)
)
SELECT
    feed, symbol, earlier + 1 AS first_missing, trade_no - 1 AS last_missing,
    try(last_missing - earlier) AS missing_trades, traded_before, event_time AS traded_after
FROM neighbours
WHERE trade_no > earlier + 1
