-- Bronze rate bars with parsed times, null where unreadable.
-- uses: time_spellings
SELECT symbol, base_currency, frequency, lower(type) AS type, instant AS datetime,
    open, high, low, close, volume::DOUBLE AS volume, NULL::INTEGER AS trades, load_date
FROM bronze_rates LEFT JOIN time_spellings ON datetime = time_text
