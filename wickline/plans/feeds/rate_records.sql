-- Every record of the intraday and daily feeds. A JSON string keeps its quotes as text, so only numbers convert.
-- uses: readable_pages
SELECT feed, page_id, position, symbol, base_currency, source, upper(asset_type) AS type,
    if(feed = 'daily', '1day', '15min') AS frequency,
    record ->> 'date' AS time_text,
    try_cast((record -> 'open')::VARCHAR AS DOUBLE) AS open,
    try_cast((record -> 'high')::VARCHAR AS DOUBLE) AS high,
    try_cast((record -> 'low')::VARCHAR AS DOUBLE) AS low,
    try_cast((record -> 'close')::VARCHAR AS DOUBLE) AS close,
    try_cast((record -> 'volume')::VARCHAR AS DOUBLE) AS volume
FROM readable_pages,
    unnest(CASE feed
        WHEN 'daily' THEN json_extract(document, '$.historical[*]')
        WHEN 'intraday' THEN json_extract(document, '$[*]')
    END) WITH ORDINALITY AS entries(record, position)
