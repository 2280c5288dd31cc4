-- uses: daily_calendar_fill, predictor_days
SELECT symbol, base_currency, frequency, predictor, count(*) AS days,
    if(count(DISTINCT close) > 1 AND count(DISTINCT price) > 1, corr(close, price), NULL) AS correlation
FROM daily_calendar_fill JOIN predictor_days USING (date)
WHERE close IS NOT NULL
GROUP BY ALL
