-- uses: model_catalog
SELECT username, model_name, model_version, mean_rating,
    row_number() OVER (ORDER BY concat_ws('/', username, model_name, model_version, '')) AS position,
    (position + 4) // 5 AS page, (count(*) OVER () + 4) // 5 AS total_pages
FROM model_catalog
WHERE lower(model_name) LIKE '%trend%' AND lower(username) LIKE '%an%' AND mean_rating > 2.5
