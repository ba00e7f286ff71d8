-- Recall and precision at every probability of each binary model that has positives.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
),
points AS (
    SELECT DISTINCT
        model_id,
        dense_rank() OVER from_top AS point_index,
        probability AS threshold,
        count(*) FILTER (label = positive_label) OVER from_top AS tp,
        count(*) FILTER (label <> positive_label) OVER from_top AS fp,
        count(*) FILTER (label = positive_label) OVER (PARTITION BY model_id) AS n_positive,
        count(*) FILTER (label <> positive_label) OVER (PARTITION BY model_id) AS n_negative
    FROM entries
    WHERE isfinite(probability)
    WINDOW from_top AS (PARTITION BY model_id ORDER BY probability DESC)
)
SELECT model_id, point_index, threshold, tp / n_positive AS recall, tp / (tp + fp) AS precision
FROM points
WHERE n_positive > 0
