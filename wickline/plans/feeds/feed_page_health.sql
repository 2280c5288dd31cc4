SELECT source, feed,
    CASE
        WHEN body IS NULL OR NOT json_valid(body) THEN 'unreadable'
        WHEN json_array_length(body, '$.error') > 0 OR json_exists(body, '$.message') THEN 'error'
        ELSE 'ok'
    END AS status,
    count(*) AS pages, max(fetched_at) AS last_fetched_at
FROM feed_pages
GROUP BY ALL
