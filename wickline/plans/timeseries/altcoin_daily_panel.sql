-- uses: predictor_days
WITH labels AS (
    SELECT symbol, datetime::DATE AS date, first(close ORDER BY datetime DESC, audit_time, close) AS label
    FROM silver_bars
    WHERE type = 'cryptos' AND base_currency = 'USD' AND frequency = '15min' AND isfinite(close) AND close > 0
    GROUP BY ALL
), prices AS (
    SELECT lower(predictor) AS name, date, price FROM predictor_days
    UNION ALL
    SELECT 'leader', date, label FROM labels WHERE symbol = 'KVXUSD'
), wide AS (
    PIVOT (FROM prices WHERE date > '2021-09-06')
    ON name IN ('leader', 'alder', 'orqusd', 'birch', 'usdqel') USING max(price) AS close
), spans AS (
    SELECT symbol, min(date) AS opens, max(date) AS ends FROM labels WHERE symbol != 'KVXUSD' GROUP BY ALL
)
SELECT symbol, date, last_value(label IGNORE NULLS) OVER w AS label, last_value(COLUMNS('_close$') IGNORE NULLS) OVER w
FROM spans JOIN wide ON date BETWEEN opens AND ends LEFT JOIN labels USING (symbol, date)
WINDOW w AS (PARTITION BY symbol ORDER BY date DESC)
