-- uses: crypto_gap_refill
WITH bronze AS (
    SELECT symbol, datetime, false AS added FROM bronze_bars WHERE asset_type = 'cryptos' AND datetime IS NOT NULL
    UNION ALL
    SELECT symbol, datetime, true FROM crypto_gap_refill
), stored AS (
    SELECT symbol, datetime, false AS added
    FROM silver_bars
    WHERE type = 'cryptos' AND base_currency = 'USD' AND frequency = '15min'
), promoted AS (
    SELECT DISTINCT symbol, datetime, true AS added
    FROM bronze LEFT JOIN (SELECT symbol, max(datetime) AS mark FROM stored GROUP BY ALL) USING (symbol)
    WHERE mark IS NULL OR datetime > mark
)
SELECT stage, symbol, min(datetime) AS init_datetime, max(datetime) AS end_datetime,
    count(*) AS row_count, count(*) FILTER (added) AS rows_added
FROM (SELECT 'bronze' AS stage, * FROM bronze UNION ALL SELECT 'silver', * FROM (FROM stored UNION ALL FROM promoted))
GROUP BY ALL
