-- uses: readable_pages
WITH entries AS (
    SELECT base_currency || entry.key AS symbol, base_currency, try_cast(entry.value::VARCHAR AS DOUBLE) AS price,
        source, page_id, fetched_at, entry.id AS position
    FROM (SELECT * FROM readable_pages WHERE feed = 'rates'), json_each(document, '$.response.rates') AS entry
    UNION ALL
    SELECT entry.value ->> 'symbol', base_currency, try_cast((entry.value -> 'price')::VARCHAR AS DOUBLE),
        source, page_id, fetched_at, entry.id
    FROM (SELECT * FROM readable_pages WHERE feed = 'quotes' AND json_type(document) = 'ARRAY'),
        json_each(document) AS entry
)
SELECT * EXCLUDE (position)
FROM entries
WHERE symbol IS NOT NULL AND isfinite(price)
QUALIFY row_number() OVER (PARTITION BY symbol, base_currency ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
