-- uses: version_files
SELECT username, model_name, model_version, count(file) AS files, count(model_type) AS signal_rows
FROM (FROM version_files UNION ALL BY NAME FROM model_signals)
ANTI JOIN (SELECT * FROM model_actions WHERE kind = 'delete') USING (username, model_name, model_version)
GROUP BY ALL
