-- The nine rates of each binary model.
WITH entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS positive_label
    FROM binary_scores
    WHERE isfinite(label)
),
counts AS (
    SELECT
        model_id,
        count(*) FILTER (label = positive_label AND prediction = positive_label) AS tp,
        count(*) FILTER (label <> positive_label AND prediction = positive_label) AS fp,
        count(*) FILTER (label = positive_label AND prediction <> positive_label) AS fn,
        count(*) FILTER (label <> positive_label AND prediction <> positive_label) AS tn
    FROM entries
    WHERE isfinite(prediction)
    GROUP BY ALL
)
SELECT
    model_id,
    tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS precision,
    tn / nullif(tn + fn, 0) AS npv,
    fp / nullif(fp + tn, 0) AS fpr,
    fp / nullif(fp + tp, 0) AS fdr,
    fn / nullif(fn + tp, 0) AS fnr,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM counts
