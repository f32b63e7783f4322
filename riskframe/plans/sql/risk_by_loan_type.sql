SELECT
    loan_type,
    count(*) AS n_rows,
    count(*) FILTER (defaulted IN (0, 1)) AS n_labeled,
    count(*) FILTER (defaulted = 1) AS n_defaults,
    n_defaults / nullif(n_labeled, 0) AS default_rate,
    median(value) FILTER (isfinite(value)) AS median_debt_burden
FROM wide_text JOIN derived_values USING (row_id, bundle)
WHERE bundle = 'train' AND column_name = 'debt_burden'
GROUP BY loan_type
