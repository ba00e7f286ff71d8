-- Each catalogued model with the metric that suits it, and its rank in that metric.
WITH pooled AS (
    SELECT model_id, label, prediction FROM binary_scores
    UNION ALL
    SELECT model_id, label, prediction FROM multiclass_scores
    UNION ALL
    SELECT model_id, label, prediction FROM regression_scores
),
entries AS (
    SELECT *, max(label) OVER (PARTITION BY model_id) AS largest
    FROM pooled
    WHERE isfinite(label) AND isfinite(prediction)
),
measured AS (
    SELECT
        model_id,
        count(*) AS n_rows,
        count(DISTINCT label) AS n_labels,
        2 * count(*) FILTER (label = largest AND prediction = largest)
            / (count(*) FILTER (label = largest) + count(*) FILTER (prediction = largest)) AS f1,
        count(*) FILTER (label = prediction) / count(*) AS accuracy,
        if(n_labels > 1, 1 - avg((label - prediction) ^ 2) / var_pop(label), NULL) AS r2
    FROM entries
    GROUP BY model_id
),
judged AS (
    SELECT
        model_id, model_name,
        coalesce(measured.n_rows, 0) AS n_rows,
        CASE
            WHEN n_labels IS NULL THEN NULL
            WHEN family = 'classification' THEN if(n_labels = 2, 'f1', 'accuracy')
            WHEN family = 'regression' THEN 'r2'
        END AS metric,
        round(CASE metric WHEN 'f1' THEN f1 WHEN 'accuracy' THEN accuracy WHEN 'r2' THEN r2 END, 6)
            AS value
    FROM model_catalog LEFT JOIN measured USING (model_id)
)
SELECT
    *,
    if(value IS NULL, NULL, rank() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST))::INT
        AS rank
FROM judged
