-- uses: loaded_bars, loaded_rates
SELECT stage, stage || '_t_' || lower(type) AS table_name, symbol, base_currency, lower(type) AS type,
    min(datetime) AS init_datetime, max(datetime) AS end_datetime, frequency AS frequencies
FROM (
    SELECT 'bronze' AS stage, * FROM (FROM loaded_bars UNION ALL FROM loaded_rates)
    UNION ALL BY NAME
    SELECT 'silver' AS stage, * FROM (FROM silver_bars UNION ALL FROM macro_bars)
)
WHERE datetime IS NOT NULL
GROUP BY ALL
