SELECT * FROM silver_bars WHERE type = 'cryptos' AND year = 2024
