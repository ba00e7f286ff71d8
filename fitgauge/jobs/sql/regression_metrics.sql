-- Error metrics of each regression model.
SELECT
    model_id,
    count(*) AS n_rows,
    sqrt(avg((label - prediction) ^ 2)) AS rmse,
    avg((label - prediction) ^ 2) AS mse,
    if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2,
    avg(abs(label - prediction)) AS mae
FROM regression_scores
WHERE isfinite(label) AND isfinite(prediction)
GROUP BY model_id
