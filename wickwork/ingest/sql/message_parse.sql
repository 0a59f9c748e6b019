SELECT
    message_id, symbol, price, quantity,
    epoch_ms(millis) AS event_time,
    date_trunc('millisecond', received_at) AS processing_time
FROM ${classified_messages}
WHERE reason IS NULL
