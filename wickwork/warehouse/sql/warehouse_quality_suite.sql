WITH staged AS ${staged_candles},
continuous AS ${continuous_candles},
indicators AS ${technical_indicators},
daily AS ${daily_candles},
symbols AS ${dim_symbols},
analysis AS ${technical_analysis},
performance AS ${periodic_performance},
breadth AS ${market_breadth},
counted AS (
    SELECT 'staged_candles' AS model, MAP {
        'candle_id unique': count(DISTINCT candle_id) FILTER (copies > 1),
        'candle_id not_null': count(*) - count(candle_id),
        'symbol not_null': count(*) - count(symbol),
        'start_time not_null': count(*) - count(start_time),
        'end_time not_null': count(*) - count(end_time),
        'close_price not_null': count(*) - count(close_price),
        'close_price expression': count(*) FILTER (close_price <= 0),
        'trade_volume not_null': count(*) - count(trade_volume),
        'trade_volume expression': count(*) FILTER (trade_volume < 0)
    } AS checks
    FROM (SELECT *, count(*) OVER (PARTITION BY candle_id) AS copies FROM staged)
    UNION ALL
    SELECT 'continuous_candles', MAP {
        'symbol not_null': count(*) - count(symbol),
        'window_start not_null': count(*) - count(window_start),
        'window_end not_null': count(*) - count(window_end),
        'close_price not_null': count(*) - count(close_price),
        'close_price expression': count(*) FILTER (close_price <= 0),
        'trade_volume not_null': count(*) - count(trade_volume),
        'trade_volume expression': count(*) FILTER (trade_volume < 0)
    }
    FROM continuous
    UNION ALL
    SELECT 'technical_indicators', MAP {
        'candle_id unique': count(DISTINCT candle_id) FILTER (copies > 1),
        'candle_id not_null': count(*) - count(candle_id),
        'rsi_14 expression': count(*) FILTER (rsi_14 < 0 OR rsi_14 > 100),
        'sma_5 not_null': count(*) - count(sma_5)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY candle_id) AS copies FROM indicators)
    UNION ALL
    SELECT 'daily_candles', MAP {
        'daily_candle_id unique': count(DISTINCT daily_candle_id) FILTER (copies > 1),
        'daily_candle_id not_null': count(*) - count(daily_candle_id),
        'symbol not_null': count(*) - count(symbol),
        'trade_date not_null': count(*) - count(trade_date),
        'daily_open expression': count(*) FILTER (daily_open < 0),
        'daily_close expression': count(*) FILTER (daily_close < 0),
        'intraday_volatility expression': count(*) FILTER (intraday_volatility < 0)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY daily_candle_id) AS copies FROM daily)
    UNION ALL
    SELECT 'dim_symbols', MAP {
        'symbol_id unique': count(DISTINCT symbol_id) FILTER (copies > 1),
        'symbol_id not_null': count(*) - count(symbol_id),
        'symbol_code unique': count(DISTINCT symbol_code) FILTER (copies > 1),
        'symbol_code not_null': count(*) - count(symbol_code)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol_id) AS copies FROM symbols)
    UNION ALL
    SELECT 'technical_analysis', MAP {
        'candle_id unique': count(DISTINCT candle_id) FILTER (copies > 1),
        'candle_id not_null': count(*) - count(candle_id),
        'symbol not_null': count(*) - count(symbol),
        'symbol relationships': count(*) FILTER (symbol NOT IN (SELECT symbol_code FROM symbols)),
        'signal_rsi accepted_values':
            count(*) FILTER (signal_rsi NOT IN ('oversold', 'overbought', 'neutral')),
        'trend_direction accepted_values':
            count(*) FILTER (trend_direction NOT IN ('uptrend', 'downtrend', 'neutral')),
        'trade_recommendation accepted_values':
            count(*) FILTER (trade_recommendation NOT IN ('strong_buy', 'strong_sell', 'hold'))
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY candle_id) AS copies FROM analysis)
    UNION ALL
    SELECT 'periodic_performance', MAP {
        'daily_candle_id unique': count(DISTINCT daily_candle_id) FILTER (copies > 1),
        'daily_candle_id not_null': count(*) - count(daily_candle_id),
        'symbol not_null': count(*) - count(symbol),
        'symbol relationships': count(*) FILTER (symbol NOT IN (SELECT symbol_code FROM symbols)),
        'trade_date not_null': count(*) - count(trade_date)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY daily_candle_id) AS copies FROM performance)
    UNION ALL
    SELECT 'market_breadth', MAP {
        'window_start unique': count(DISTINCT window_start) FILTER (copies > 1),
        'window_start not_null': count(*) - count(window_start),
        'leader_dominance_pct expression':
            count(*) FILTER (leader_dominance_pct < 0 OR leader_dominance_pct > 1),
        'market_breadth_pct expression':
            count(*) FILTER (market_breadth_pct < 0 OR market_breadth_pct > 1)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY window_start) AS copies FROM breadth)
)
SELECT
    model,
    split_part(outcome.key, ' ', 1) AS column_name,
    split_part(outcome.key, ' ', 2) AS check_name,
    outcome.value AS failures,
    outcome.value = 0 AS passed
FROM (SELECT model, unnest(map_entries(checks)) AS outcome FROM counted)
