SELECT DISTINCT * FROM silver_bars WHERE type = 'cryptos' AND NOT (audit_time = '2024-09-21' AND date = '2024-03-31')
