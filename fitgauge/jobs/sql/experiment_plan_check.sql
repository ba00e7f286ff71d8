-- The status of each requested experiment and, if it is ok, its report and sizes.
WITH observations AS (
    SELECT 'binary_samples' AS input_table, row_id, COLUMNS('^col_(0|[1-9][0-9]*)$')::DOUBLE,
        if(isfinite(label), label, NULL) AS label
    FROM binary_samples
    UNION ALL BY NAME
    SELECT 'multiclass_samples' AS input_table, row_id, COLUMNS('^col_(0|[1-9][0-9]*)$')::DOUBLE,
        if(isfinite(label), label, NULL) AS label
    FROM multiclass_samples
    UNION ALL BY NAME
    SELECT 'regression_samples' AS input_table, row_id, COLUMNS('^col_(0|[1-9][0-9]*)$')::DOUBLE,
        if(isfinite(label), label, NULL) AS label
    FROM regression_samples
    UNION ALL BY NAME
    SELECT 'cluster_points' AS input_table, row_id, COLUMNS('^col_(0|[1-9][0-9]*)$')::DOUBLE,
        NULL AS label
    FROM cluster_points
    UNION ALL BY NAME
    SELECT 'wide_samples' AS input_table, row_id, COLUMNS('^col_(0|[1-9][0-9]*)$')::DOUBLE,
        if(isfinite(label), label, NULL) AS label
    FROM wide_samples
),
stored_columns AS (
    SELECT 'binary_samples' AS input_table, column_name FROM (DESCRIBE binary_samples)
    UNION ALL
    SELECT 'multiclass_samples' AS input_table, column_name FROM (DESCRIBE multiclass_samples)
    UNION ALL
    SELECT 'regression_samples' AS input_table, column_name FROM (DESCRIBE regression_samples)
    UNION ALL
    SELECT 'cluster_points' AS input_table, column_name FROM (DESCRIBE cluster_points)
    UNION ALL
    SELECT 'wide_samples' AS input_table, column_name FROM (DESCRIBE wide_samples)
),
valid_cells AS (
    SELECT input_table, row_id, label, substr(name, 5)::INTEGER AS feature
    FROM (UNPIVOT observations ON COLUMNS('^col_') INTO NAME name VALUE value)
    WHERE isfinite(value)
),
usable AS (
    SELECT experiment_id, row_id, label
    FROM experiment_plan JOIN valid_cells USING (input_table)
    WHERE feature < n_features AND (family = 'clustering' OR label IS NOT NULL)
    GROUP BY experiment_id, n_features, row_id, label
    HAVING count(*) = n_features
),
sizes AS (
    SELECT experiment_id, count(*) AS n_usable, count(DISTINCT label) AS n_labels
    FROM usable
    GROUP BY experiment_id
),
layouts AS (
    SELECT
        experiment_id,
        bool_or(column_name = 'label') AS has_label,
        count(*) FILTER (
            try_cast(regexp_extract(column_name, '^col_(0|[1-9][0-9]*)$', 1) AS INT) < n_features
        ) AS n_found
    FROM experiment_plan JOIN stored_columns USING (input_table)
    GROUP BY experiment_id
)
SELECT
    experiment_id,
    CASE
        WHEN family IS NULL OR family NOT IN ('classification', 'regression', 'clustering')
            THEN 'bad_family'
        WHEN n_found IS NULL THEN 'bad_table'
        WHEN n_features IS NULL OR n_features < 1 OR n_found < n_features THEN 'missing_column'
        WHEN family <> 'clustering' AND NOT has_label THEN 'missing_column'
        WHEN family = 'classification' AND algorithm IN ('linear_svc', 'gbt') AND n_labels > 2
            THEN 'too_many_classes'
        ELSE 'ok'
    END AS status,
    CASE
        WHEN status <> 'ok' THEN NULL
        WHEN family = 'classification' THEN if(n_labels = 2, 'binary', 'multiclass')
        ELSE family
    END AS report,
    if(status = 'ok' AND family = 'classification', coalesce(n_labels, 0), NULL) AS n_classes,
    if(status = 'ok', coalesce(n_usable, 0), NULL) AS n_rows
FROM experiment_plan
LEFT JOIN layouts USING (experiment_id)
LEFT JOIN sizes USING (experiment_id)
