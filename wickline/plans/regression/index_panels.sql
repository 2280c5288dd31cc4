-- Each coin's closes beside the filled index closes, for the training period and for the forward period.
WITH periods(period, opens, ends) AS (
    VALUES ('training', TIMESTAMPTZ '2021-09-15 13:30:00+00', TIMESTAMPTZ '2023-12-31 23:45:00+00'),
        ('forward', TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-09-02 00:00:00+00')
), coins AS (
    SELECT symbol, datetime, first(close ORDER BY audit_time, close) AS close
    FROM silver_bars
    WHERE type = 'cryptos' AND base_currency = 'USD' AND frequency = '15min' AND isfinite(close) AND close > 0
    GROUP BY ALL
), indices AS (
    PIVOT (
        SELECT lower(symbol) AS name, datetime, first(close ORDER BY audit_time, close) AS price
        FROM macro_bars
        WHERE isfinite(close) AND close > 0
        GROUP BY ALL
    ) ON name IN ('alder', 'birch', 'cedar', 'hazel', 'larch', 'maple', 'rowan') USING max(price) AS close
)
SELECT period, symbol, datetime, close,
    coalesce(
        last_value(COLUMNS('_close$') IGNORE NULLS) OVER (coin ORDER BY datetime),
        last_value(COLUMNS('_close$') IGNORE NULLS) OVER (coin ORDER BY datetime DESC)
    )
FROM coins JOIN periods ON datetime BETWEEN opens AND ends LEFT JOIN indices USING (datetime)
WINDOW coin AS (PARTITION BY period, symbol)
