-- uses: series_closes
WITH averaged AS (
    SELECT *, close - lag(close) OVER w AS change, 100 * change / lag(close) OVER w AS pct_change,
        if(row_number() OVER w >= 14, avg(close) OVER (w ROWS 13 PRECEDING), NULL) AS sma_14,
        if(row_number() OVER w >= 50, avg(close) OVER (w ROWS 49 PRECEDING), NULL) AS sma_50,
        if(row_number() OVER w >= 200, avg(close) OVER (w ROWS 199 PRECEDING), NULL) AS sma_200,
        coalesce(change, 0) AS a, coalesce(lag(close) OVER w - lag(close, 2) OVER w, 0) AS b
    FROM series_closes
    WINDOW w AS (PARTITION BY symbol, base_currency, frequency ORDER BY datetime)
)
SELECT * EXCLUDE (a, b), if(a = 0 AND b = 0, 50, 100 * (greatest(a, 0) + greatest(b, 0)) / (abs(a) + abs(b))) AS rsi
FROM averaged
