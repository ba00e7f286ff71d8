-- Two-by-two counts of each binary model, its largest label being positive.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
)
SELECT
    model_id, positive_label,
    count(*) FILTER (label = positive_label AND prediction = positive_label) AS tp,
    count(*) FILTER (label <> positive_label AND prediction = positive_label) AS fp,
    count(*) FILTER (label = positive_label AND prediction <> positive_label) AS fn,
    count(*) FILTER (label <> positive_label AND prediction <> positive_label) AS tn
FROM entries
WHERE isfinite(prediction)
GROUP BY ALL
