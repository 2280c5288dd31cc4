-- uses: prediction_errors
WITH ranged AS (
    SELECT *, min(miss) OVER (PARTITION BY run_id, symbol) AS low,
        max(miss) OVER (PARTITION BY run_id, symbol) - low AS width,
        if(width = 0, 0, least(floor(round(30 * (miss - low) / width, 9)), 29)) AS place
    FROM prediction_errors
)
SELECT run_id, symbol, bin::INTEGER AS bin, low + width * bin / 30 AS bin_start,
    low + width * (bin + 1) / 30 AS bin_end,
    count(*) FILTER (place = bin) AS errors
FROM ranged, range(30) AS bins(bin)
WHERE width > 0 OR bin = 0
GROUP BY ALL
