-- The first twelve features of the wide table, in stored order.
SELECT row_id, COLUMNS('^col_([0-9]|10|11)$') FROM wide_samples
