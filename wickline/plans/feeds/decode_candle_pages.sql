-- uses: exchange_records
WITH typed AS (
    SELECT symbol, page_id, position,
        to_timestamp(try_cast(record ->> 0 AS BIGINT)) AS datetime,
        list_transform([1, 2, 3, 4, 6], lambda i: try_cast(record ->> i AS DOUBLE)) AS raw,
        list_transform(raw, lambda x: if(isfinite(x), x, NULL)) AS amounts,
        try_cast(record ->> 7 AS INTEGER) AS trades
    FROM exchange_records
    WHERE feed = 'candles' AND json_array_length(record) = 8 AND json_type(record -> 0) IN ('BIGINT', 'UBIGINT')
)
SELECT symbol, datetime, amounts[1] AS open, amounts[2] AS high, amounts[3] AS low, amounts[4] AS close,
    amounts[5] AS volume, trades
FROM typed
WHERE datetime <= TIMESTAMPTZ '2024-09-23 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY page_id DESC, position DESC) = 1
