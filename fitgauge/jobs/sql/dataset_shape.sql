-- Rows and columns of each training table.
SELECT
    'binary_samples' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE binary_samples))::INTEGER AS n_cols
FROM binary_samples
UNION ALL
SELECT
    'multiclass_samples' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE multiclass_samples))::INTEGER AS n_cols
FROM multiclass_samples
UNION ALL
SELECT
    'regression_samples' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE regression_samples))::INTEGER AS n_cols
FROM regression_samples
UNION ALL
SELECT
    'cluster_points' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE cluster_points))::INTEGER AS n_cols
FROM cluster_points
UNION ALL
SELECT
    'wide_samples' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE wide_samples))::INTEGER AS n_cols
FROM wide_samples
