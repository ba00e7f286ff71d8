-- Trapezoidal precision-recall area of each binary model and kind of score.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
),
scored AS (
    SELECT model_id, score_kind, score, label = positive_label AS is_positive
    FROM entries UNPIVOT (score FOR score_kind IN (raw_score, probability))
),
points AS (
    SELECT DISTINCT
        model_id, score_kind, score,
        count(*) FILTER (is_positive) OVER from_top AS tp,
        count(*) OVER from_top AS called
    FROM scored
    WHERE isfinite(score)
    WINDOW from_top AS (PARTITION BY model_id, score_kind ORDER BY score DESC)
),
strips AS (
    SELECT
        *,
        tp - lag(tp, 1, 0) OVER from_top AS width,
        (tp / called + coalesce(lag(tp / called) OVER from_top, tp / called)) / 2 AS height
    FROM points
    WINDOW from_top AS (PARTITION BY model_id, score_kind ORDER BY score DESC)
)
SELECT
    model_id, score_kind,
    max(tp) AS n_positive,
    max(called) - n_positive AS n_negative,
    sum(width * height) / nullif(n_positive, 0) AS area_under_pr
FROM strips
GROUP BY model_id, score_kind
