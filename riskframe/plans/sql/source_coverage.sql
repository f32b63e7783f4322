WITH counts AS (
    SELECT bundle, [f, r, c, d, l, a] AS counts
    FROM (SELECT bundle, customer_id, count(*) AS f FROM financial GROUP BY ALL)
    NATURAL FULL JOIN (SELECT bundle, customer_id, count(*) AS r FROM regional GROUP BY ALL)
    NATURAL FULL JOIN (SELECT bundle, customer_id, count(*) AS c FROM credit GROUP BY ALL)
    NATURAL FULL JOIN (SELECT bundle, customer_id, count(*) AS d FROM applicants GROUP BY ALL)
    NATURAL FULL JOIN (SELECT bundle, customer_id, count(*) AS l FROM loan_details GROUP BY ALL)
    NATURAL FULL JOIN (SELECT bundle, customer_id, count(*) AS a FROM applications GROUP BY ALL)
    WHERE customer_id IS NOT NULL
)
SELECT
    bundle,
    array_to_string([if(n IS NULL, '0', '1') FOR n IN counts], '') AS pattern,
    count(*) AS n_customers,
    sum(list_product(counts))::BIGINT AS n_wide_rows,
    max(list_product(counts))::BIGINT AS max_fanout
FROM counts
GROUP BY bundle, pattern
