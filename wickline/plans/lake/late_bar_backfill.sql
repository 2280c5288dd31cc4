-- uses: promotable_bars
SELECT * EXCLUDE (kind, mark)
FROM promotable_bars ANTI JOIN silver_bars USING (symbol, base_currency, frequency, datetime)
WHERE kind = 'bars' AND datetime < mark
