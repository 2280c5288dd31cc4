-- uses: series_closes
SELECT *,
    CASE
        WHEN close > lag(close) OVER w AND close > lead(close) OVER w THEN 'Peak'
        WHEN close < lag(close) OVER w AND close < lead(close) OVER w THEN 'Trough'
    END AS pattern,
    lead(datetime) OVER w AS known_at
FROM series_closes
WINDOW w AS (PARTITION BY symbol, base_currency, frequency ORDER BY datetime)
QUALIFY pattern IS NOT NULL
