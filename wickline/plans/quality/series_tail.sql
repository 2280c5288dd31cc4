-- uses: series_closes
SELECT symbol, base_currency, frequency,
    (row_number() OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime DESC))::INTEGER AS position,
    datetime, close
FROM series_closes
QUALIFY position <= 15
