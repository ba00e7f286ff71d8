-- The highest of the probability cut-offs with the best F1, for each binary model.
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
SELECT
    model_id, threshold, tp, fp,
    n_positive - tp AS fn,
    n_negative - fp AS tn,
    2 * tp / (2 * tp + fp + fn) AS f1
FROM points
WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold DESC) = 1
