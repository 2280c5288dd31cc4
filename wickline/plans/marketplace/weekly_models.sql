-- The merged catalog, with the series of each model and the script that selects its strategy.
-- uses: version_files, model_catalog, catalog_merge_actions
WITH held AS (
    SELECT username, model_name, model_version, min(file) AS file
    FROM version_files
    WHERE file IN ('rsi_trend.py', 'trix_wave.py')
    GROUP BY ALL
)
SELECT merged.*, base_currency, frequency, file AS script
FROM catalog_merge_actions AS merged
JOIN model_catalog USING (username, model_name, model_version)
LEFT JOIN held USING (username, model_name, model_version)
WHERE published_by IS NULL
UNION ALL
SELECT merged.*, base_currency, frequency, if(script_file IN ('rsi_trend.py', 'trix_wave.py'), script_file, NULL)
FROM catalog_merge_actions AS merged JOIN model_actions ON action_id = published_by
