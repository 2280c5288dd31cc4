-- Tries every centre near a point.
-- uses: training_panel
WITH scaled AS (
    SELECT symbol, datetime, predictor,
        30 * (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w) AS u,
        17 * (label - min(label) OVER w) / (max(label) OVER w - min(label) OVER w) AS v
    FROM training_panel UNPIVOT (x FOR predictor IN (rowan_close, birch_close, alder_close))
    WINDOW w AS (PARTITION BY symbol, predictor)
    QUALIFY isfinite(u) AND isfinite(v)
), candidates AS (
    SELECT *, (floor(2 * u) + dx)::INTEGER AS cell_x, (floor(2 * v) + dy)::INTEGER AS cell_y
    FROM scaled, range(-1, 3) AS across(dx), range(-1, 3) AS upward(dy)
), nearest AS (
    SELECT *
    FROM candidates
    WHERE cell_x BETWEEN 0 AND 60 AND cell_y BETWEEN 0 AND 34 AND cell_x % 2 = cell_y % 2
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime, predictor
        ORDER BY round(pow(u - cell_x / 2, 2) + 3 * pow(v - cell_y / 2, 2), 9), cell_x, cell_y
    ) = 1
)
SELECT symbol, predictor, cell_x, cell_y, count(*) AS points FROM nearest GROUP BY ALL
