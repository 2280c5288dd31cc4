-- uses: daily_calendar_fill
WITH trended AS (
    SELECT symbol, base_currency, frequency, date, close_forward AS value, dayofweek(date) AS weekday,
        if(count(*) OVER week = 7, avg(close_forward) OVER week, NULL) AS trend
    FROM daily_calendar_fill
    WINDOW week AS (
        PARTITION BY symbol, base_currency, frequency ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
    QUALIFY count(*) OVER (PARTITION BY symbol, base_currency, frequency) >= 14
), seasons AS (
    SELECT symbol, base_currency, frequency, weekday,
        avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY symbol, base_currency, frequency) AS season
    FROM trended
    GROUP BY symbol, base_currency, frequency, weekday
)
SELECT symbol, base_currency, frequency, date, value, trend, if(abs(season) < 1e-9 * value, 0, season) AS seasonal,
    if(abs(value - trend - season) < 1e-9 * value, 0, value - trend - season) AS residual
FROM trended JOIN seasons USING (symbol, base_currency, frequency, weekday)
