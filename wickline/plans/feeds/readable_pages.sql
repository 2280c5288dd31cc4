-- Landed pages whose body is JSON.
SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM feed_pages
WHERE json_valid(body)
