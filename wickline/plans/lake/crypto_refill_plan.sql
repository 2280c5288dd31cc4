SELECT *, (DATE '2024-09-23' - mark::DATE)::INTEGER AS days_behind,
    if(days_behind < 7, 'ApiOHLC', 'ApiTrades') AS origin
FROM (SELECT symbol, max(datetime) AS mark FROM bronze_bars WHERE asset_type = 'cryptos' GROUP BY ALL)
WHERE mark IS NOT NULL
