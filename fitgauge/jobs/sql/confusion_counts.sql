-- The confusion cells of each multiclass model.
SELECT model_id, label, prediction, count(*) AS n
FROM multiclass_scores
WHERE isfinite(label) AND isfinite(prediction)
GROUP BY ALL
