-- Walks through each run one row at a time; `entry` is null while flat.
-- uses: paired_forecasts
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, lag(predicted) OVER w AS previous, row_number() OVER w AS i
    FROM paired_forecasts
    WINDOW w AS (PARTITION BY run_id, symbol ORDER BY datetime)
), states(run_id, symbol, i, entry) AS (
    SELECT run_id, symbol, i, NULL::DOUBLE FROM numbered WHERE i = 1
    UNION ALL
    SELECT bar.run_id, bar.symbol, bar.i,
        CASE
            WHEN predicted IS NULL OR previous IS NULL THEN entry
            WHEN entry IS NULL THEN if(predicted > previous, previous, NULL)
            WHEN previous > 0.95 * entry AND previous < 1.1 * entry THEN entry
        END
    FROM states
    JOIN numbered AS bar ON bar.run_id = states.run_id AND bar.symbol = states.symbol AND bar.i = states.i + 1
)
SELECT run_id, symbol, datetime, predicted, close, (entry + predicted + previous IS NOT NULL)::INTEGER AS signal
FROM numbered JOIN states USING (run_id, symbol, i)
