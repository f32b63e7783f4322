SELECT
    bundle, customer_id,
    coalesce(
        COLUMNS(* EXCLUDE (bundle, customer_id)),
        median(COLUMNS(* EXCLUDE (bundle, customer_id))) OVER (PARTITION BY bundle)
    )
FROM (
    SELECT
        bundle, customer_id,
        nullif(nullif(COLUMNS(* EXCLUDE (customer_id, bundle, extracted_at)), 'inf'), '-inf')
    FROM financial_amounts
)
