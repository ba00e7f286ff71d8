-- Multinomial naive Bayes on the binary table, scoring its training rows.
WITH usable AS (
    SELECT *
    FROM binary_samples
    WHERE isfinite(col_0) AND isfinite(col_1) AND isfinite(col_2) AND isfinite(col_3)
        AND least(col_0, col_1, col_2, col_3) >= 0
        AND label IN (0, 1)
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
),
scores AS (
    SELECT
        row_id, label, class,
        prior + col_0 * w0 + col_1 * w1 + col_2 * w2 + col_3 * w3 AS score,
        exp(score - max(score) OVER (PARTITION BY row_id, label)) AS odds
    FROM (SELECT *, unnest((SELECT list(classes) FROM classes), recursive := true) FROM usable)
)
SELECT
    row_id, label,
    max(score) FILTER (class = 1) AS raw_score,
    sum(if(class = 1, odds, 0)) / sum(odds) AS probability,
    first(class ORDER BY score DESC, class) AS prediction
FROM scores
GROUP BY row_id, label
