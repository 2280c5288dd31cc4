-- uses: submissions, version_files
WITH judged AS (
    SELECT *,
        CASE
            WHEN NOT complete THEN 'incomplete'
            WHEN [username, model_name, model_version] IN (SELECT [username, model_name, model_version]
                FROM version_files) THEN 'exists'
            WHEN row_number()
                OVER (PARTITION BY username, model_name, model_version, complete ORDER BY acted_at, action_id) > 1
                    THEN 'exists'
            ELSE 'accepted'
        END AS status,
        string_split(regexp_replace(coalesce(requirements, ''), '[ \r\n]', '', 'g'), ',') AS entries
    FROM submissions
)
SELECT action_id, username, model_name, model_version, status,
    if(status = 'accepted', concat_ws('_', username, model_name, model_version, 'job'), NULL) AS job_name,
    if(status = 'accepted', coalesce(array_to_string([e FOR e IN entries IF NOT starts_with(e, 'lakesdk')], ','), ''),
        NULL) AS packages
FROM judged
