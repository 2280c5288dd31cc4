-- uses: loaded_rates, incremental_rates_load, time_spellings
WITH bronze AS (
    SELECT symbol, base_currency, frequency, datetime, false AS added, load_date
    FROM loaded_rates WHERE datetime IS NOT NULL
    UNION ALL
    SELECT symbol, base_currency, frequency, instant, true, load_date
    FROM incremental_rates_load JOIN time_spellings ON datetime = time_text
), stored AS (
    SELECT symbol, base_currency, frequency, datetime, false AS added
    FROM silver_bars WHERE type IN ('forex', 'commodities')
), promoted AS (
    SELECT DISTINCT symbol, base_currency, frequency, datetime, true AS added
    FROM bronze LEFT JOIN (
        SELECT symbol, base_currency, frequency, max(datetime) AS mark FROM stored GROUP BY ALL
    ) USING (symbol, base_currency, frequency)
    WHERE load_date BETWEEN '2024-09-07' AND '2024-09-23' AND (mark IS NULL OR datetime > mark)
)
SELECT stage, symbol, base_currency, frequency, min(datetime) AS init_datetime, max(datetime) AS end_datetime,
    count(*) AS row_count, count(*) FILTER (added) AS rows_added
FROM (
    SELECT 'bronze' AS stage, * EXCLUDE (load_date) FROM bronze
    UNION ALL
    SELECT 'silver', * FROM (FROM stored UNION ALL FROM promoted)
)
GROUP BY ALL
