-- The first copy of every crypto and index bar and of every recent rate bar, shaped for silver, with its series' mark.
-- uses: loaded_bars, loaded_rates, silver_marks
WITH cleaned AS (
    SELECT * EXCLUDE (open, high, low, close, volume),
        if(isfinite(COLUMNS('^(open|high|low|close|volume)$')), COLUMNS('^(open|high|low|close|volume)$'), NULL)
    FROM (
        SELECT 'bars' AS kind, * FROM loaded_bars
        UNION ALL
        SELECT 'rates', * FROM loaded_rates WHERE load_date BETWEEN '2024-09-07' AND '2024-09-23'
    )
    WHERE datetime IS NOT NULL
)
SELECT kind, mark, symbol, base_currency, type, datetime, datetime::DATE AS date,
    strftime(datetime, '%H:%M:%S') AS time,
    frequency, year(datetime)::INTEGER AS year, month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day,
    open, high, low, close, volume, trades, DATE '2024-09-23' AS audit_time
FROM cleaned LEFT JOIN silver_marks USING (symbol, base_currency, frequency)
QUALIFY row_number() OVER (
    PARTITION BY kind, symbol, base_currency, frequency, datetime
    ORDER BY load_date, close, open, high, low, volume, trades, type
) = 1
