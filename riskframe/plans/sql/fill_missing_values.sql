SELECT
    bundle, customer_id,
    coalesce(
        COLUMNS(* EXCLUDE (customer_id, bundle, extracted_at)),
        median(COLUMNS(* EXCLUDE (customer_id, bundle, extracted_at))) OVER (PARTITION BY bundle)
    )
FROM (SELECT * REPLACE (coalesce(num_delinquencies_2yrs, 0) AS num_delinquencies_2yrs) FROM credit)
