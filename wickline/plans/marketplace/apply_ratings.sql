-- uses: model_catalog
WITH appended AS (
    SELECT username, model_name, model_version, list_concat(ratings, votes) AS ratings,
        coalesce(len(votes), 0) AS new_votes
    FROM model_catalog LEFT JOIN (
        SELECT username, model_name, model_version, list(rating ORDER BY acted_at, action_id) AS votes
        FROM model_actions
        WHERE kind = 'rate' AND rating BETWEEN 1 AND 5
        GROUP BY ALL
    ) USING (username, model_name, model_version)
)
SELECT *, list_avg(ratings) AS mean_rating, trunc(mean_rating)::INTEGER AS stars FROM appended
