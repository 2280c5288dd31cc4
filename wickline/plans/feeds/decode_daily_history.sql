-- uses: readable_pages, rate_records
WITH records AS (
    SELECT * FROM rate_records WHERE feed = 'daily'
    UNION ALL BY NAME
    SELECT feed, page_id, base_currency || rates.key AS symbol, base_currency, days.key AS time_text,
        try_cast(rates.value::VARCHAR AS DOUBLE) AS close
    FROM (SELECT * FROM readable_pages WHERE feed = 'rate_history'),
        json_each(document, '$.response') AS days, json_each(days.value) AS rates
)
SELECT feed, symbol, base_currency, '1day' AS frequency, try_cast(time_text AS DATE) AS date, open, high, low, close,
    volume
FROM records
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d')
    AND try_cast(time_text AS DATE) BETWEEN '2023-07-01' AND '2024-08-29'
QUALIFY row_number() OVER (PARTITION BY feed, symbol, base_currency, time_text ORDER BY page_id DESC, position DESC) = 1
