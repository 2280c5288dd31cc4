SELECT symbol, base_currency, date, type, frequency, datetime, close
FROM (FROM silver_bars UNION ALL FROM macro_bars)
WHERE NOT (type = 'commodities' AND frequency = '15min')
QUALIFY row_number() OVER (
    PARTITION BY symbol, base_currency, date ORDER BY datetime DESC, audit_time, close NULLS LAST, frequency, type
) = 1
