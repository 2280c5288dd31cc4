-- uses: trade_buckets
SELECT * FROM trade_buckets
