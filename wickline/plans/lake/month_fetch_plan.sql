SELECT symbol, base_currency, month_start::DATE AS month_start, last_day(month_start) AS month_end,
    count(DISTINCT datetime) FILTER (date_trunc('month', datetime::DATE) = month_start) AS stored_bars
FROM silver_bars, generate_series(DATE '2023-07-01', DATE '2024-08-29', INTERVAL 1 MONTH) AS months(month_start)
WHERE type IN ('forex', 'commodities') AND frequency = '15min'
GROUP BY ALL
