-- The three smoothing stages row by row, once over each whole series and once over the evaluation period alone.
-- uses: series_closes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY scope, symbol, base_currency, frequency) AS series,
        row_number() OVER (PARTITION BY scope, symbol, base_currency, frequency ORDER BY datetime) AS i
    FROM series_closes, (VALUES ('history'), ('period')) AS scopes(scope)
    WHERE scope = 'history' OR datetime BETWEEN '2024-01-01 00:00:00+00' AND '2024-09-01 00:00:00+00'
), stages(series, i, once, twice, thrice) AS (
    SELECT series, i, close, close, close FROM numbered WHERE i = 1
    UNION ALL
    SELECT bar.series, bar.i, (2 * close + 13 * once) / 15 AS e1,
        if(bar.i <= 14, e1, (2 * e1 + 13 * twice) / 15) AS e2,
        if(bar.i <= 27, e2, (2 * e2 + 13 * thrice) / 15)
    FROM stages JOIN numbered AS bar ON bar.series = stages.series AND bar.i = stages.i + 1
), rates AS (
    SELECT *, if(i >= 41, 100 * (thrice / lag(thrice) OVER (PARTITION BY series ORDER BY i) - 1), NULL) AS trix
    FROM numbered JOIN stages USING (series, i)
)
SELECT scope, symbol, base_currency, frequency, datetime, close, if(i >= 14, once, NULL) AS ema, trix,
    if(i >= 54, avg(trix) OVER (PARTITION BY series ORDER BY i ROWS 13 PRECEDING), NULL) AS trix_signal
FROM rates
