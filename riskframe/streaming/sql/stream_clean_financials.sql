WITH
cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_id, * EXCLUDE (extracted_at) FROM financial_amounts)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id, bundle, customer_id))))
),
trained AS (
    SELECT
        name, median(value) AS median,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, 3 * (q3 - q1) AS reach
    FROM cells
    WHERE bundle = 'train'
    GROUP BY name
),
cleaned AS (
    SELECT
        *,
        credit_utilization * debt_to_income_ratio AS credit_pressure,
        monthly_payment / nullif(monthly_free_cash_flow + 1, 0) AS payment_stress
    FROM (
        SELECT
            row_id, bundle, customer_id, name,
            if(value IS NULL, median, least(greatest(value, q1 - reach), q3 + reach)) AS value
        FROM cells JOIN trained USING (name)
    ) PIVOT (
        first(value) FOR name IN (
            monthly_income, existing_monthly_debt, monthly_payment, monthly_free_cash_flow,
            available_credit, credit_usage_amount, total_debt_amount, total_monthly_debt_payment,
            revolving_balance, credit_utilization, debt_to_income_ratio
        )
    )
)
SELECT * EXCLUDE (row_id, bundle) REPLACE (
    coalesce(payment_stress, (SELECT median(payment_stress) FROM cleaned WHERE bundle = 'train'))
        AS payment_stress
)
FROM cleaned
WHERE bundle = 'score'
