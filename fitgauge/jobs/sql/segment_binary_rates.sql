-- Counts and main rates of each binary model in each segment.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
),
counts AS (
    SELECT
        model_id, segment,
        count(*) FILTER (label = positive_label AND prediction = positive_label) AS tp,
        count(*) FILTER (label <> positive_label AND prediction = positive_label) AS fp,
        count(*) FILTER (label = positive_label AND prediction <> positive_label) AS fn,
        count(*) FILTER (label <> positive_label AND prediction <> positive_label) AS tn
    FROM entries
    WHERE isfinite(prediction)
    GROUP BY ALL
)
SELECT
    *,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM counts
