-- A bar for every symbol and quarter of an hour that holds a usable trade.
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, time) AS datetime,
    first(price ORDER BY time, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY time, trade_id) AS close,
    coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume, count(*)::INTEGER AS trades
FROM (SELECT DISTINCT * FROM trades WHERE isfinite(price) AND price > 0)
GROUP BY ALL
