-- The instant of every readable text time in bronze and in the rate feeds.
-- uses: rate_records
SELECT time_text,
    try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%d-%m-%Y'])
        AT TIME ZONE 'UTC' AS instant
FROM (SELECT datetime AS time_text FROM bronze_rates UNION SELECT time_text FROM rate_records)
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d-\d\d-\d{4}') AND instant IS NOT NULL
