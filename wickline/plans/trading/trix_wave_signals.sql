-- uses: smoothed_closes
WITH orders AS (
    SELECT *,
        CASE
            WHEN lag(gap) OVER w < 0 AND gap > 0 AND close < lag(close) OVER w AND close < lead(close) OVER w THEN 1
            WHEN lag(gap) OVER w > 0 AND gap < 0 AND close > lag(close) OVER w AND close > lead(close) OVER w THEN 0
        END AS wanted
    FROM (SELECT *, round(trix - trix_signal, 9) AS gap FROM smoothed_closes WHERE scope = 'period')
    WINDOW w AS (PARTITION BY symbol, base_currency, frequency ORDER BY datetime)
)
SELECT symbol, base_currency, frequency, datetime, close,
    coalesce(last_value(wanted IGNORE NULLS) OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime),
        0) AS signal
FROM orders
