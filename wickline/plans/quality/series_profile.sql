WITH long AS (
    SELECT symbol, base_currency, frequency, datetime,
        unnest(['open', 'high', 'low', 'close', 'volume', 'trades']) AS column_name,
        unnest([open, high, low, close, volume, trades]) AS raw
    FROM silver_bars
)
SELECT symbol, base_currency, frequency, column_name, count(*) AS row_count,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime,
    count(*) FILTER (raw IS NULL OR isnan(raw)) AS missing, count(*) FILTER (isinf(raw)) AS infinite,
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM (SELECT *, if(isfinite(raw), raw, NULL) AS x FROM long)
GROUP BY ALL
