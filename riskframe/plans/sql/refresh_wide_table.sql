SELECT * REPLACE (
    if(customer_id IS NULL, refreshed, bool_or(refreshed) OVER (PARTITION BY bundle, customer_id))
        AS refreshed
)
FROM (
    SELECT
        bundle, customer_id, * EXCLUDE (bundle, customer_id, extracted_at),
        greatest(
            financial.extracted_at, regional.extracted_at, credit.extracted_at,
            applicants.extracted_at, loan_details.extracted_at, applications.extracted_at
        ) >= TIMESTAMP '2024-12-01' AS refreshed
    FROM financial
    FULL JOIN regional USING (bundle, customer_id)
    FULL JOIN credit USING (bundle, customer_id)
    FULL JOIN applicants USING (bundle, customer_id)
    FULL JOIN loan_details USING (bundle, customer_id)
    FULL JOIN applications USING (bundle, customer_id)
)
