-- Replays each model's actions one at a time.
-- uses: model_catalog, submissions
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT [username, model_name, model_version] AS model, action_id, kind, symbol, rating,
        action_id IN (SELECT action_id FROM submissions WHERE complete) AS complete,
        row_number() OVER (PARTITION BY username, model_name, model_version ORDER BY acted_at, action_id) AS step
    FROM model_actions
), listed AS (
    SELECT [username, model_name, model_version] AS model, symbol, ratings FROM model_catalog
), states(model, step, present, symbol, published_by, ratings) AS (
    SELECT model, 0::BIGINT, ratings IS NOT NULL, symbol, NULL::BIGINT, ratings
    FROM listed FULL JOIN (SELECT DISTINCT model FROM steps) USING (model)
    UNION ALL
    SELECT now.model, now.step, kind != 'delete' AND (present OR complete),
        if(present, was.symbol, now.symbol), if(present, published_by, action_id),
        CASE
            WHEN NOT present THEN []
            WHEN kind = 'rate' AND rating BETWEEN 1 AND 5 THEN list_append(ratings, rating)
            ELSE ratings
        END
    FROM states AS was JOIN steps AS now ON now.model = was.model AND now.step = was.step + 1
)
SELECT model[1] AS username, model[2] AS model_name, model[3] AS model_version, symbol, published_by,
    len(ratings) AS votes, list_avg(ratings) AS mean_rating
FROM states
QUALIFY step = max(step) OVER (PARTITION BY model) AND present
