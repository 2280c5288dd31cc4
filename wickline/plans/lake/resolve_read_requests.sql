-- uses: gold_coverage_rebuild
WITH covered AS (
    SELECT table_name, symbol, year(min(init_datetime)) AS opens, year(max(end_datetime)) AS ends
    FROM gold_coverage_rebuild
    GROUP BY ALL
), asked AS (
    SELECT call_id, table_name, coalesce(symbol, 'ALL_SYMBOLS') AS symbol,
        coalesce(from_year, 0) AS since, coalesce(to_year, 9999) AS until,
        table_name IN (SELECT table_name FROM covered) AS known
    FROM sdk_calls
    WHERE endpoint = 'reader'
), clamped AS (
    SELECT call_id, since, until, known, opens, ends, greatest(since, opens) AS low, least(until, ends) AS high
    FROM asked
    LEFT JOIN covered ON asked.table_name = covered.table_name AND asked.symbol IN (covered.symbol, 'ALL_SYMBOLS')
)
SELECT call_id,
    CASE
        WHEN since > until THEN 'reversed_years'
        WHEN known IS NOT TRUE THEN 'unknown_table'
        WHEN count(opens) = 0 THEN 'unknown_symbol'
        WHEN since > max(ends) OR until < min(opens) THEN 'outside_coverage'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', count(*) FILTER (low <= high), NULL) AS symbols,
    if(status = 'ok', sum(greatest(high - low + 1, 0)), NULL)::BIGINT AS symbol_years,
    if(status = 'ok', min(low) FILTER (low <= high), NULL)::INTEGER AS first_year,
    if(status = 'ok', max(high) FILTER (low <= high), NULL)::INTEGER AS last_year
FROM clamped
GROUP BY call_id, since, until, known
