WITH verdicts AS (
    SELECT symbol, start_time, candle_id, unnest([
        {c: 'symbol', k: 'not_null', failed: symbol IS NULL, v: NULL},
        {c: 'start_time', k: 'not_null', failed: start_time IS NULL, v: NULL},
        {c: 'end_time', k: 'not_null', failed: end_time IS NULL, v: NULL},
        {c: 'close_price', k: 'not_null', failed: close_price IS NULL, v: NULL},
        {c: 'trade_volume', k: 'not_null', failed: trade_volume IS NULL, v: NULL},
        {c: 'close_price', k: 'expression', failed: close_price <= 0, v: close_price},
        {c: 'trade_volume', k: 'expression', failed: trade_volume < 0, v: trade_volume}
    ], recursive := true)
    FROM ${staged_candles}
)
SELECT symbol, start_time, c AS column_name, k AS check_name, candle_id, v AS bad_value
FROM verdicts
WHERE failed
