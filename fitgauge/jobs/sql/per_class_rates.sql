-- The nine one-vs-rest rates of every class of every multiclass model.
WITH cells AS (
    SELECT model_id, label AS actual, prediction, count(*) AS n
    FROM multiclass_scores
    WHERE isfinite(label) AND isfinite(prediction)
    GROUP BY ALL
),
classes AS (
    SELECT model_id, actual AS label FROM cells
    UNION
    SELECT model_id, prediction FROM cells
),
counts AS (
    SELECT
        model_id, label,
        sum(if(actual = label AND prediction = label, n, 0))::BIGINT AS tp,
        sum(if(actual <> label AND prediction = label, n, 0))::BIGINT AS fp,
        sum(if(actual = label AND prediction <> label, n, 0))::BIGINT AS fn,
        sum(if(actual <> label AND prediction <> label, n, 0))::BIGINT AS tn
    FROM classes JOIN cells USING (model_id)
    GROUP BY ALL
)
SELECT
    model_id, label,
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
