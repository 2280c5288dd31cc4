-- uses: paired_forecasts
SELECT *, if(predicted > lag(predicted) OVER w, 1, 0) AS signal
FROM paired_forecasts
WINDOW w AS (PARTITION BY run_id, symbol ORDER BY datetime)
QUALIFY row_number() OVER w > 1
