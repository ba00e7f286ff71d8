-- Accuracy and label-weighted F1, precision and recall of each multiclass model.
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
    model_id,
    sum(tp + fn)::BIGINT AS n_rows,
    sum(tp) / n_rows AS accuracy,
    sum((tp + fn) * 2 * tp / (2 * tp + fp + fn)) / n_rows AS weighted_f1,
    sum(if(tp > 0, (tp + fn) * tp / (tp + fp), 0)) / n_rows AS weighted_precision,
    sum(if(tp > 0, (tp + fn) * tp / (tp + fn), 0)) / n_rows AS weighted_recall
FROM counts
GROUP BY model_id
