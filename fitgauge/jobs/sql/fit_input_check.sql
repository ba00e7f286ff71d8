-- Every value that a standard fit cannot use, with the first reason that applies.
WITH cells AS (
    SELECT 'binary_samples' AS table_name, row_id, column_name, value
    FROM binary_samples
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (col_0, col_1, col_2, col_3, label))
    UNION ALL
    SELECT 'multiclass_samples', row_id, column_name, value
    FROM multiclass_samples
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (col_0, col_1, col_2, col_3, label))
    UNION ALL
    SELECT 'cluster_points', row_id, column_name, value
    FROM cluster_points
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (col_0, col_1, col_2, col_3))
)
SELECT
    table_name, row_id, column_name,
    CASE
        WHEN value IS NULL THEN 'null'
        WHEN isnan(value) THEN 'nan'
        WHEN isinf(value) THEN 'infinite'
        WHEN table_name = 'cluster_points' THEN NULL
        WHEN column_name <> 'label' THEN if(value < 0, 'negative', NULL)
        WHEN table_name = 'binary_samples' THEN if(value IN (0, 1), NULL, 'bad_class')
        WHEN value < 0 OR value <> floor(value) THEN 'bad_class'
    END AS reason
FROM cells
WHERE reason IS NOT NULL
