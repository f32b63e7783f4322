SELECT
    column_name AS feature,
    CASE
        WHEN trained.bundle IS NULL THEN 'removed'
        WHEN batch.bundle IS NULL THEN 'zero_filled'
        ELSE 'kept'
    END AS action,
    trained.feature_index
FROM (FROM kept WHERE bundle = 'train') AS trained
FULL JOIN (FROM kept WHERE bundle = 'score') AS batch USING (column_name)
