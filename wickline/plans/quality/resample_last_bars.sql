WITH timed AS (
    SELECT *, try_cast(concat(year, '-', month, '-', day, ' ', time, '+00') AS TIMESTAMPTZ) AS moment
    FROM silver_bars
    WHERE type = 'cryptos'
), buckets AS (
    SELECT symbol, base_currency, frequency, time_bucket(INTERVAL 15 MINUTE, moment) AS datetime,
        last(open ORDER BY moment, audit_time, open) FILTER (isfinite(open)) AS open,
        last(high ORDER BY moment, audit_time, high) FILTER (isfinite(high)) AS high,
        last(low ORDER BY moment, audit_time, low) FILTER (isfinite(low)) AS low,
        last(close ORDER BY moment, audit_time, close) FILTER (isfinite(close)) AS close,
        last(volume ORDER BY moment, audit_time, volume) FILTER (isfinite(volume)) AS volume,
        last(trades ORDER BY moment, audit_time, trades) FILTER (trades IS NOT NULL) AS trades
    FROM timed
    GROUP BY ALL
)
SELECT * FROM buckets WHERE COLUMNS(*) IS NOT NULL
