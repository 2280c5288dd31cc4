-- uses: training_panel
WITH long AS (
    SELECT symbol, datetime, if(draw < 30, 'test', 'train') AS split,
        unnest(['rowan', 'birch', 'alder']) AS name, unnest([rowan_close, birch_close, alder_close]) AS x
    FROM training_panel
), scales AS (
    SELECT symbol, name, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM long WHERE split = 'train' GROUP BY ALL HAVING count(DISTINCT x) > 1
), scores AS (
    SELECT symbol, datetime, split, name, (x - mean) / deviation AS score FROM long
    LEFT JOIN scales USING (symbol, name)
)
PIVOT scores ON name IN ('rowan', 'birch', 'alder') USING max(if(abs(score) < 1e-9, 0, score)) AS z
