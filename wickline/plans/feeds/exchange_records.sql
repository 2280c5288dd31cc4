-- The records under the first list in the result of each error-free exchange page.
-- uses: readable_pages
WITH lists AS (
    SELECT *, list_filter(json_extract(document, '$.result.*'), lambda entry: json_type(entry) = 'ARRAY')[1] AS records
    FROM readable_pages
    WHERE feed IN ('candles', 'trades') AND coalesce(json_array_length(document, '$.error'), 0) = 0
)
SELECT feed, symbol, page_id, position, record
FROM lists, unnest(json_extract(records, '$[*]')) WITH ORDINALITY AS entries(record, position)
