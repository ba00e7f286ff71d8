-- The confusion cells of each binary model, once the whole log has arrived.
SELECT model_id, label, prediction, count(*) AS n
FROM binary_scores
WHERE isfinite(label) AND isfinite(prediction)
GROUP BY ALL
