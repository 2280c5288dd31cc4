SELECT symbol, base_currency, frequency, datetime, count(*) AS copies,
    count(DISTINCT [open, high, low, close, volume, trades]) AS versions,
    min(audit_time) AS first_audit, max(audit_time) AS last_audit
FROM silver_bars
GROUP BY ALL
HAVING count(*) > 1
