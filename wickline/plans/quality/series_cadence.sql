WITH gaps AS (
    SELECT *, if(frequency = '1day', 86400, 900)::BIGINT * 1000000 AS step,
        epoch_us(datetime) - lag(epoch_us(datetime))
            OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime) AS gap
    FROM (SELECT DISTINCT symbol, base_currency, frequency, datetime FROM silver_bars)
)
SELECT symbol, base_currency, frequency, count(*) AS bars, count(*) FILTER (gap = step) AS regular_gaps,
    count(*) FILTER (gap > step) AS long_gaps, count(*) FILTER (gap < step) AS short_gaps,
    min(datetime) FILTER (gap = step) AS first_regular, max(gap) // 1000000 AS max_gap_seconds
FROM gaps
GROUP BY ALL
