-- Error metrics of each regression model over the seven days from every date.
WITH windowed AS (
    SELECT *, scored_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM regression_scores
    WHERE scored_at IS NOT NULL AND isfinite(label) AND isfinite(prediction)
)
SELECT
    model_id, window_start,
    count(*) AS n_rows,
    sqrt(avg((label - prediction) ^ 2)) AS rmse,
    avg((label - prediction) ^ 2) AS mse,
    if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2,
    avg(abs(label - prediction)) AS mae
FROM windowed
GROUP BY model_id, window_start
