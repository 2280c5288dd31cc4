-- uses: series_closes
WITH daily AS (
    SELECT symbol, base_currency, frequency, datetime::DATE AS date, arg_max(close, datetime) AS close
    FROM series_closes
    GROUP BY ALL
), calendar AS (
    SELECT symbol, base_currency, frequency, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY symbol, base_currency, frequency
)
SELECT *,
    last_value(close IGNORE NULLS) OVER (series ORDER BY date) AS close_forward,
    last_value(close IGNORE NULLS) OVER (series ORDER BY date DESC) AS close_backward
FROM calendar LEFT JOIN daily USING (symbol, base_currency, frequency, date)
WINDOW series AS (PARTITION BY symbol, base_currency, frequency)
