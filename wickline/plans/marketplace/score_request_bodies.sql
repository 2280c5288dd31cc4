WITH bodies AS (
    SELECT call_id, if(json_valid(body), json_extract(body, '$.inputs[*]'), []) AS entries
    FROM sdk_calls WHERE endpoint = 'predict'
), inputs AS (
    SELECT call_id, row_no, [try_cast(value::VARCHAR AS DOUBLE) FOR value IN json_extract(entry, '$[*]')] AS x
    FROM bodies, unnest(entries) WITH ORDINALITY AS numbered(entry, row_no)
)
SELECT call_id, row_no::INTEGER AS row_no, 200 AS status,
    if(x[1] + x[2] IS NULL, NULL, x[3] + greatest(3 * x[1], x[2] + 2)) AS prediction, 2 * x[1] + 3 AS linear_prediction
FROM inputs
UNION ALL
SELECT call_id, 0, 400, NULL, NULL FROM bodies WHERE len(entries) = 0
