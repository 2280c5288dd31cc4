-- Bronze crypto and index bars with their implied currency and frequency.
SELECT symbol, 'USD' AS base_currency, '15min' AS frequency, asset_type AS type, datetime,
    open, high, low, close, volume, trades, load_date
FROM bronze_bars
