-- The RSI rule on the silver grid of the evaluation period, and on bars built from trades.
-- uses: trade_buckets
WITH closes AS (
    SELECT 'silver' AS source, symbol, base_currency, frequency, datetime, close
    FROM silver_bars
    WHERE isfinite(close) AND close > 0 AND datetime >= '2024-01-01 00:00:00+00' AND datetime < '2024-09-01 00:15:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, base_currency, frequency, time_bucket(INTERVAL 15 MINUTE, datetime)
        ORDER BY datetime DESC, audit_time DESC, close DESC
    ) = 1
    UNION ALL BY NAME
    SELECT 'trades' AS source, symbol, datetime, close FROM trade_buckets
), measured AS (
    SELECT *, row_number() OVER w AS i,
        avg(close) OVER (w ROWS 49 PRECEDING) / avg(close) OVER (w ROWS 199 PRECEDING) - 1 AS trend,
        close - lag(close) OVER w AS a, lag(close) OVER w - lag(close, 2) OVER w AS b,
        if(a = 0 AND b = 0, 50, round(100 * (greatest(a, 0) + greatest(b, 0)) / (abs(a) + abs(b)), 6)) AS rsi
    FROM closes
    WINDOW w AS (PARTITION BY source, symbol, base_currency, frequency ORDER BY datetime)
)
SELECT source, symbol, base_currency, frequency, datetime, close,
    CASE
        WHEN i < 200 THEN 0
        WHEN rsi < 30 AND trend > 1e-10 THEN 1
        WHEN rsi > 80 AND trend < -1e-10 THEN -1
        ELSE 0
    END AS signal
FROM measured
