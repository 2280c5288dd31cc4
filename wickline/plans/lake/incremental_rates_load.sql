-- uses: rate_records, time_spellings, loaded_rates
SELECT symbol, base_currency, frequency, source, type, time_text AS datetime, open, high, low, close,
    try_cast(trunc(volume) AS BIGINT) AS volume, DATE '2024-09-23' AS load_date
FROM rate_records
JOIN time_spellings USING (time_text)
LEFT JOIN (
    SELECT symbol, base_currency, frequency, max(datetime) AS mark FROM loaded_rates GROUP BY ALL
) USING (symbol, base_currency, frequency)
WHERE instant::DATE BETWEEN '2024-09-07' AND '2024-09-23' AND (mark IS NULL OR instant > mark)
QUALIFY row_number() OVER (
    PARTITION BY symbol, base_currency, frequency, instant ORDER BY page_id DESC, position DESC
) = 1
