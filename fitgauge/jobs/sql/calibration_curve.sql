-- Mean probability and share of positives of each binary model, in ten bins of equal width.
WITH entries AS (
    SELECT model_id, probability, (label = max(label) OVER (PARTITION BY model_id))::INT AS outcome
    FROM binary_scores
    WHERE isfinite(label)
)
SELECT
    model_id,
    least(floor(probability * 10), 9)::INT AS bin,
    count(*) AS n_rows,
    avg(probability) AS mean_probability,
    avg(outcome) AS positive_share
FROM entries
WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
GROUP BY ALL
