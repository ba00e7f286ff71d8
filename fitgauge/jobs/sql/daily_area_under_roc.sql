-- ROC area of each binary model per day, from the rank sum of the positives.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
),
scored AS (
    SELECT
        model_id, scored_at::DATE AS day,
        probability AS score, label = positive_label AS is_positive
    FROM entries
    WHERE scored_at IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_id, day ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, day, score) - 1) / 2 AS mean_rank
    FROM scored
    WHERE isfinite(score)
)
SELECT
    model_id, day,
    count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS area_under_roc
FROM ranked
GROUP BY model_id, day
