SELECT
    customer_id, applications.extracted_at, defaulted AS label,
    (coalesce(sum(defaulted) OVER same_type, 0) + 0.05::DOUBLE)
        / (count(*) OVER same_type + 1) AS loan_type_encoding,
    (coalesce(sum(defaulted) OVER same_purpose, 0) + 0.05::DOUBLE)
        / (count(*) OVER same_purpose + 1) AS loan_purpose_encoding,
    (coalesce(sum(defaulted) OVER same_channel, 0) + 0.05::DOUBLE)
        / (count(*) OVER same_channel + 1) AS sales_channel_encoding
FROM applications
JOIN loan_details USING (bundle, customer_id)
JOIN loan_types ON stored IS NOT DISTINCT FROM loan_type
WHERE bundle = 'train' AND defaulted IN (0, 1)
WINDOW
    same_type AS (
        PARTITION BY canonical ORDER BY applications.extracted_at
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_purpose AS (
        PARTITION BY loan_purpose ORDER BY applications.extracted_at
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_channel AS (
        PARTITION BY sales_channel ORDER BY applications.extracted_at
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
