WITH documents AS (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS document FROM trade_messages
),
fields AS (
    SELECT
        *,
        document ->> '$.s' AS symbol,
        if(json_type(document, '$.t') LIKE '%INT', try_cast(document ->> '$.t' AS BIGINT), NULL)
            AS trade_no,
        if(json_type(document, '$.T') LIKE '%INT', try_cast(document ->> '$.T' AS BIGINT), NULL)
            AS millis,
        [
            try_cast(digits AS DOUBLE) FOR digits IN [document ->> '$.p', document ->> '$.q']
            IF regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ] AS numbers,
        [coalesce(kind, 'NULL') FOR kind IN json_type(document, ['$.s', '$.p', '$.q', '$.T'])]
            AS kinds
    FROM documents
)
SELECT
    message_id, feed, received_at, payload, symbol, trade_no, millis,
    numbers[1] AS price,
    numbers[2] AS quantity,
    CASE
        WHEN json_type(document) != 'OBJECT' THEN 'not_json_object'
        WHEN (document ->> '$.e') IS DISTINCT FROM 'trade' THEN 'not_trade'
        WHEN list_contains(kinds, 'NULL') THEN 'missing_field'
        WHEN (
            kinds[1] = 'VARCHAR' AND isfinite(price) AND isfinite(quantity)
            AND millis BETWEEN 0 AND 253402300799999
        ) IS NOT TRUE THEN 'bad_value'
    END AS reason
FROM fields
