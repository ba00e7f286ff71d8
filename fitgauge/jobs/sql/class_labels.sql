-- The classes of each labelled table in ascending order.
WITH labelled AS (
    SELECT 'binary_samples' AS table_name, label FROM binary_samples
    UNION ALL
    SELECT 'multiclass_samples', label FROM multiclass_samples
)
SELECT
    table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY label) - 1)::INTEGER AS class_index,
    label,
    count(*) AS n_rows,
    class_index = 1 AND count(*) OVER (PARTITION BY table_name) = 2 AS is_positive
FROM labelled
WHERE isfinite(label)
GROUP BY table_name, label
