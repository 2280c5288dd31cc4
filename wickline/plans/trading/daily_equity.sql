-- uses: equity_curves
WITH daily AS (
    SELECT username, model_name, model_version, datetime::DATE AS date,
        arg_max(close, datetime) AS close, arg_max(portfolio_value, datetime) AS portfolio_value
    FROM equity_curves
    GROUP BY ALL
), calendar AS (
    SELECT username, model_name, model_version,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY username, model_name, model_version
)
SELECT * FROM calendar LEFT JOIN daily USING (username, model_name, model_version, date)
