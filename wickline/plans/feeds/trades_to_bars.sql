-- uses: trade_buckets
SELECT symbol, datetime, epoch(datetime)::BIGINT AS timestamp, open, high, low, close, volume, trades
FROM trade_buckets
WHERE datetime < TIMESTAMPTZ '2024-09-23 00:00:00+00'
