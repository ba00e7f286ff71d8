-- Accuracy of each multiclass model per day, counting every log entry once.
WITH entries AS (
    SELECT DISTINCT score_id, model_id, scored_at::DATE AS day, label = prediction AS is_correct
    FROM multiclass_scores
    WHERE scored_at IS NOT NULL AND isfinite(label) AND isfinite(prediction)
)
SELECT
    model_id, day,
    count(*) AS n_rows,
    count(*) FILTER (is_correct) AS n_correct,
    n_correct / n_rows AS accuracy
FROM entries
GROUP BY model_id, day
