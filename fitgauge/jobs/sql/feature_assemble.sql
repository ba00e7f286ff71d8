-- The first four features of the wide table as one list, in stored order.
SELECT
    row_id, segment, remark, label,
    [col_2::DOUBLE, col_1::DOUBLE, col_0::DOUBLE, col_3::DOUBLE] AS features
FROM wide_samples
WHERE isfinite(col_0) AND isfinite(col_1) AND col_2 IS NOT NULL AND col_3 IS NOT NULL
