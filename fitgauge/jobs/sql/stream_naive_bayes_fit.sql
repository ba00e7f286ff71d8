-- The parameters of multinomial naive Bayes on the whole multiclass table.
WITH usable AS (
    SELECT *
    FROM multiclass_samples
    WHERE isfinite(col_0) AND isfinite(col_1) AND isfinite(col_2) AND isfinite(col_3)
        AND least(col_0, col_1, col_2, col_3) >= 0
        AND isfinite(label) AND label >= 0 AND label = floor(label)
),
classes AS (
    SELECT
        label AS class,
        count(*) AS n_rows,
        ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS prior,
        ln((sum(col_0) + 1) / (sum(col_0 + col_1 + col_2 + col_3) + 4)) AS w0,
        ln((sum(col_1) + 1) / (sum(col_0 + col_1 + col_2 + col_3) + 4)) AS w1,
        ln((sum(col_2) + 1) / (sum(col_0 + col_1 + col_2 + col_3) + 4)) AS w2,
        ln((sum(col_3) + 1) / (sum(col_0 + col_1 + col_2 + col_3) + 4)) AS w3
    FROM usable
    GROUP BY label
)
SELECT
    class AS label,
    unnest(['prior', 'col_0', 'col_1', 'col_2', 'col_3']) AS term,
    n_rows,
    unnest([prior, w0, w1, w2, w3]) AS log_value
FROM classes
