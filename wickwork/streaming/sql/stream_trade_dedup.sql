SELECT message_id, feed, symbol, trade_no, price, quantity, epoch_ms(millis) AS event_time
FROM ${classified_messages}
WHERE reason IS NULL
QUALIFY trade_no IS NULL
    OR row_number() OVER (PARTITION BY feed, symbol, trade_no ORDER BY received_at, message_id) = 1
