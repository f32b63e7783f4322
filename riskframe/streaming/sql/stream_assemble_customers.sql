WITH arrivals AS (
    SELECT bundle, customer_id, [f, r, c, d, l, a] AS times
    FROM (SELECT bundle, customer_id, min(extracted_at) AS f FROM financial GROUP BY ALL)
    NATURAL FULL JOIN
        (SELECT bundle, customer_id, min(extracted_at) AS r FROM regional GROUP BY ALL)
    NATURAL FULL JOIN
        (SELECT bundle, customer_id, min(extracted_at) AS c FROM credit GROUP BY ALL)
    NATURAL FULL JOIN
        (SELECT bundle, customer_id, min(extracted_at) AS d FROM applicants GROUP BY ALL)
    NATURAL FULL JOIN
        (SELECT bundle, customer_id, min(extracted_at) AS l FROM loan_details GROUP BY ALL)
    NATURAL FULL JOIN
        (SELECT bundle, customer_id, min(extracted_at) AS a FROM applications GROUP BY ALL)
    WHERE customer_id IS NOT NULL
)
SELECT
    bundle, customer_id,
    list_count(times)::INT AS n_sources,
    list_filter(
        [
            'financial_ratios', 'geographic_data', 'credit_history', 'demographics',
            'loan_details', 'application_metadata'
        ],
        lambda name, place: times[place] IS NULL
    ).array_to_string(',') AS missing_sources,
    list_min(times) AS first_at,
    if(n_sources = 6, list_max(times), NULL) AS complete_at
FROM arrivals
