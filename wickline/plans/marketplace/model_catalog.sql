-- uses: version_files
WITH folders AS (
    SELECT username, model_name, model_version,
        max(content) FILTER (file = 'metadata.json' AND json_valid(content)) AS metadata
    FROM version_files
    GROUP BY ALL
    HAVING bool_or(regexp_full_match(file, '[^/]*\.(py|ipynb)'))
)
SELECT username, model_name, model_version, metadata ->> 'description' AS description,
    metadata ->> 'model_type' AS model_type,
    metadata ->> 'symbol' AS symbol, metadata ->> 'base_currency' AS base_currency,
    metadata ->> 'frecuency' AS frequency,
    metadata ->> 'requirements' AS requirements,
    [vote::INTEGER FOR vote IN json_extract(metadata, '$.ratings[*]')
        IF json_type(vote) IN ('BIGINT', 'UBIGINT')] AS ratings,
    list_avg(ratings) AS mean_rating, trunc(mean_rating)::INTEGER AS stars
FROM folders
WHERE json_type(metadata) = 'OBJECT'
