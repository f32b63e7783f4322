SELECT
    column_name, n_values, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence - 1e-9) AS n_below,
    count(*) FILTER (value > upper_fence + 1e-9) AS n_above
FROM wide_values JOIN fences USING (bundle, column_name)
WHERE bundle = 'train'
GROUP BY ALL
