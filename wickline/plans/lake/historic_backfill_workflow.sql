-- uses: file_bars, historic_rates_load, time_spellings
WITH bronze AS (
    SELECT asset_type AS type, symbol, 'USD' AS base_currency, '15min' AS frequency, datetime FROM file_bars
    UNION ALL
    SELECT lower(type), symbol, base_currency, frequency, instant
    FROM historic_rates_load JOIN time_spellings ON datetime = time_text
)
SELECT * EXCLUDE (datetime), min(datetime) AS init_datetime, max(datetime) AS end_datetime, count(*) AS row_count
FROM (SELECT 'bronze' AS stage, * FROM bronze UNION ALL SELECT DISTINCT 'silver', * FROM bronze)
WHERE datetime IS NOT NULL
GROUP BY ALL
