-- uses: readable_pages
WITH arrays AS (
    SELECT symbol, page_id, json_extract(document, '$.t[*]') AS times,
        list_transform(['o', 'h', 'l', 'c', 'v'], lambda name:
            list_transform(json_extract(json_extract(document, name), '$[*]'), lambda x: try_cast(x::VARCHAR AS DOUBLE))
        ) AS amounts
    FROM readable_pages
    WHERE feed = 'chart'
), bars AS (
    SELECT symbol, page_id, unnest(times)::VARCHAR AS seconds, generate_subscripts(times, 1) AS position,
        unnest(amounts[1]) AS open, unnest(amounts[2]) AS high, unnest(amounts[3]) AS low,
        unnest(amounts[4]) AS close, unnest(amounts[5]) AS volume
    FROM arrays
)
SELECT seconds AS timestamp, open, high, low, close, volume, NULL::INTEGER AS trades, 'ApiOHLC' AS origin,
    DATE '2024-09-23' AS load_date, symbol, to_timestamp(seconds::BIGINT) AS datetime, year(datetime)::INTEGER AS year
FROM bars
WHERE regexp_full_match(seconds, '\d+')
    AND try_cast(seconds AS BIGINT) BETWEEN epoch(DATE '2021-09-23') AND epoch(DATE '2024-09-23')
QUALIFY row_number() OVER (PARTITION BY symbol, seconds ORDER BY page_id DESC, position DESC) = 1
