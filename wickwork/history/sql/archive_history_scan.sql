SELECT
    symbol, event_date, count(*) AS trades,
    sum(quantity) AS total_quantity,
    sum(price * quantity) AS turnover,
    if(total_quantity > 0, turnover / total_quantity, NULL) AS average_price,
    min(price) AS low, max(price) AS high
FROM trade_archive
WHERE event_date BETWEEN '2025-03-24' AND '2025-04-03'
GROUP BY symbol, event_date
