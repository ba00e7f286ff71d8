-- One-vs-rest ROC area of every class, from the rank sum of the positives.
WITH listed AS (
    SELECT
        model_id, label,
        unnest(probability) AS score,
        (generate_subscripts(probability, 1) - 1)::INTEGER AS class_index
    FROM multiclass_scores
    WHERE isfinite(label)
),
scored AS (
    SELECT *, label = class_index AS is_positive FROM listed
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_id, class_index ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, class_index, score) - 1) / 2 AS mean_rank
    FROM scored
    WHERE isfinite(score)
)
SELECT
    model_id, class_index,
    count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS area_under_roc
FROM ranked
GROUP BY model_id, class_index
