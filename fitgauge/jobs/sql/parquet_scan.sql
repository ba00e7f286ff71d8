-- The binary training table as it is stored.
SELECT * FROM binary_samples
