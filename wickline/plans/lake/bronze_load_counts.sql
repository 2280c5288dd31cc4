-- uses: loaded_bars, loaded_rates
SELECT *,
    (sum(load_rows) OVER (PARTITION BY table_name, symbol, base_currency, frequency))::BIGINT AS series_rows,
    (sum(load_rows) OVER (PARTITION BY table_name))::BIGINT AS table_rows,
    count(DISTINCT load_date) OVER (PARTITION BY table_name) AS table_loads
FROM (
    SELECT 'bronze_t_' || lower(type) AS table_name, symbol, base_currency, frequency, load_date, count(*) AS load_rows
    FROM (FROM loaded_bars UNION ALL FROM loaded_rates)
    GROUP BY ALL
)
