-- uses: loaded_rates
WITH later AS (SELECT * FROM loaded_rates WHERE datetime IS NOT NULL)
SELECT symbol, base_currency, frequency, datetime, open, high, low, close, volume, year(datetime)::INTEGER AS year
FROM (
    SELECT * FROM later
    UNION ALL BY NAME
    SELECT * FROM silver_bars
    WHERE type IN ('forex', 'commodities') AND year(datetime) NOT IN (SELECT year(datetime) FROM later)
)
