-- uses: training_panel
WITH long AS (
    FROM training_panel UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^label$|_close$')))
), pairs AS (
    SELECT a.symbol, a.name AS column_a, b.name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM long AS a JOIN long AS b ON a.symbol = b.symbol AND a.datetime = b.datetime AND a.name < b.name
)
SELECT symbol, column_a, column_b, count(x) AS n,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
