-- uses: rate_records
SELECT symbol, base_currency, frequency, source, type, time_text AS datetime, open, high, low, close,
    try_cast(trunc(volume) AS BIGINT) AS volume, DATE '2024-09-23' AS load_date
FROM rate_records
WHERE feed = 'intraday' AND length(time_text) = 19
    AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S')::DATE BETWEEN '2023-07-01' AND '2024-08-31'
QUALIFY row_number() OVER (PARTITION BY symbol, base_currency, time_text ORDER BY page_id DESC, position DESC) = 1
