-- The files that lie under a version's folder, at any depth.
SELECT parts[2] AS username, parts[3] AS model_name, parts[4] AS model_version,
    array_to_string(parts[5:], '/') AS file, content
FROM (SELECT string_split(path, '/') AS parts, content FROM model_files)
WHERE parts[1] = 'models' AND len(parts) >= 5
