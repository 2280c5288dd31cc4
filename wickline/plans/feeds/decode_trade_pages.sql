-- uses: exchange_records
WITH typed AS (
    SELECT *, try_cast(record ->> 6 AS BIGINT) AS trade_id,
        try_cast(record ->> 0 AS DOUBLE) AS price, try_cast(record ->> 1 AS DOUBLE) AS volume
    FROM exchange_records
    WHERE feed = 'trades' AND json_array_length(record) = 7
        AND json_type(record -> 2) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(record -> 6) IN ('BIGINT', 'UBIGINT')
)
SELECT symbol, trade_id,
    make_timestamptz(((record ->> 2)::DECIMAL(24, 6) * 1000000)::BIGINT) AS time,
    if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume,
    record ->> 3 AS buy_sell, record ->> 4 AS market_limit, record ->> 5 AS miscellaneous
FROM typed
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY page_id DESC, position DESC) = 1
