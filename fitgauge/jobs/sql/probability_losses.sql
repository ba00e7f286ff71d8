-- Brier score, log loss and calibration error over ten bins, for each binary model.
WITH entries AS (
    SELECT model_id, probability, (label = max(label) OVER (PARTITION BY model_id))::INT AS outcome
    FROM binary_scores
    WHERE isfinite(label)
),
binned AS (
    SELECT *, avg(probability - outcome) OVER own_bin AS gap
    FROM entries
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
    WINDOW own_bin AS (PARTITION BY model_id, least(floor(probability * 10), 9))
)
SELECT
    model_id,
    count(*) AS n_rows,
    avg((probability - outcome) ^ 2) AS brier_score,
    -avg(ln(greatest(if(outcome = 1, probability, 1 - probability), 1e-16))) AS log_loss,
    avg(abs(gap)) AS calibration_error
FROM binned
GROUP BY model_id
