-- One bronze row for every line of the historic bar files that is not blank.
WITH split AS (
    SELECT folder, file_name,
        list_transform(string_split(line, ','),
            lambda f: nullif(regexp_replace(f, '^\s+|\s+$', '', 'g'), '')) AS fields,
        list_transform(fields, lambda f: if(isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)) AS numbers
    FROM csv_lines
    WHERE folder IN ('cryptos', 'indices') AND regexp_matches(line, '\S')
)
SELECT folder AS asset_type, fields[1] AS timestamp,
    numbers[2] AS open, numbers[3] AS high, numbers[4] AS low, numbers[5] AS close, numbers[6] AS volume,
    if(regexp_full_match(fields[7], '[+-]?\d+'), try_cast(fields[7] AS INTEGER), NULL) AS trades,
    if(folder = 'cryptos', 'historic', 'scraping') AS origin, DATE '2024-09-23' AS load_date,
    if(folder = 'cryptos', replace(file_name, '_15.csv', ''), split_part(file_name, '_', 1)) AS symbol,
    if(regexp_full_match(fields[1], '\d{1,10}'), to_timestamp(numbers[1]), NULL) AS datetime,
    year(datetime)::INTEGER AS year
FROM split
