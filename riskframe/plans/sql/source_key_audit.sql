WITH distinct_rows AS (
    SELECT 'financial_ratios' AS source_name, cust_num AS key, *, count(*) AS copies
    FROM financial_ratios GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'geographic_data' AS source_name, id AS key, *, count(*) AS copies
    FROM geographic_data GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'credit_history' AS source_name, customer_number AS key, *, count(*) AS copies
    FROM credit_history GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'demographics' AS source_name, cust_id AS key, *, count(*) AS copies
    FROM demographics GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'loan_details' AS source_name, customer_id AS key, *, count(*) AS copies
    FROM loan_details GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'application_metadata' AS source_name, customer_ref AS key, *, count(*) AS copies
    FROM application_metadata GROUP BY ALL
)
SELECT
    source_name, bundle,
    sum(n)::BIGINT AS n_rows,
    coalesce(max(n) FILTER (key IS NULL), 0) AS n_null_keys,
    count(key) AS n_customers,
    count(key) FILTER (n > 1) AS n_repeated_customers,
    sum(n - n_distinct)::BIGINT AS n_extra_copies,
    first(key ORDER BY n DESC, key) FILTER (key IS NOT NULL) AS top_customer_id,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS top_rows
FROM (
    SELECT source_name, bundle, key, sum(copies)::BIGINT AS n, count(*) AS n_distinct
    FROM distinct_rows
    GROUP BY ALL
)
GROUP BY source_name, bundle
