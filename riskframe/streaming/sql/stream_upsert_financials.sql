SELECT DISTINCT ON (bundle, customer_id)
    bundle, * EXCLUDE (bundle), count(*) OVER (PARTITION BY bundle, customer_id) AS n_rows
FROM financial_amounts
WHERE customer_id IS NOT NULL
ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
