-- uses: crypto_refill_plan, decode_candle_pages, trades_to_bars
SELECT epoch(datetime)::BIGINT::VARCHAR AS timestamp, open, high, low, close, volume, trades, origin,
    DATE '2024-09-23' AS load_date, symbol, datetime, year(datetime)::INTEGER AS year
FROM (
    SELECT *, 'ApiOHLC' AS origin FROM decode_candle_pages
    UNION ALL BY NAME
    SELECT * EXCLUDE (timestamp), 'ApiTrades' AS origin FROM trades_to_bars
) JOIN crypto_refill_plan USING (symbol, origin)
WHERE datetime > mark
