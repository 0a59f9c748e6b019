WITH whole_log AS (SELECT * FROM candles_log),
commands(command_no, named, rebuilt) AS (
    VALUES
        (1, ['technical_analysis'], []),
        (2, ['technical_indicators', 'continuous_candles'],
            ['technical_indicators', 'continuous_candles']),
        (3, ['technical_analysis'],
            ['technical_indicators', 'continuous_candles', 'technical_analysis']),
        (4, ['staged_candles', 'market_breadth'],
            ['technical_indicators', 'continuous_candles', 'technical_analysis'])
),
summaries AS (
    SELECT false AS is_current, * FROM (
        WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-03-20 00:00:00')
        SELECT * FROM ${model_summaries} JOIN ${model_failures} USING (model)
    )
    UNION ALL
    SELECT true, * FROM ${model_summaries} JOIN ${model_failures} USING (model)
)
SELECT command_no, model, model IN named AS selected, row_count, control_sum,
    if(command_no = 4 AND model IN named, failures, NULL) AS failures
FROM commands
JOIN summaries ON is_current = (model = 'staged_candles' OR model IN rebuilt)
