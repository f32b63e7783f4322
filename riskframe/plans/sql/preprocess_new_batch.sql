WITH aligned AS (
    SELECT row_id, column_name, if(feature_values.bundle IS NULL, 0, value) AS value
    FROM (
        SELECT
            row_id,
            unnest((SELECT list(column_name) FROM kept WHERE bundle = 'train')) AS column_name
        FROM wide
        WHERE bundle = 'score'
    )
    LEFT JOIN feature_values USING (row_id, column_name)
)
SELECT
    customer_id, monthly_income, existing_monthly_debt, monthly_payment, monthly_free_cash_flow,
    available_credit, credit_usage_amount, total_debt_amount, total_monthly_debt_payment,
    credit_utilization, debt_to_income_ratio, province, credit_score, num_delinquencies_2yrs,
    num_bankruptcies, num_accounts, num_open_accounts, age, annual_income, education,
    marital_status, years_employed, num_dependents, loan_amount, loan_type, term_months,
    loan_purpose, sales_channel, debt_burden, credit_pressure, payment_stress, credit_efficiency,
    delinquency_severity
FROM aligned PIVOT (
    first(value) FOR column_name IN (
        monthly_income, existing_monthly_debt, monthly_payment, monthly_free_cash_flow,
        available_credit, credit_usage_amount, total_debt_amount, total_monthly_debt_payment,
        credit_utilization, debt_to_income_ratio, credit_score, num_delinquencies_2yrs,
        num_bankruptcies, num_accounts, num_open_accounts, age, annual_income, years_employed,
        num_dependents, loan_amount, term_months, debt_burden, credit_pressure, payment_stress,
        credit_efficiency, delinquency_severity
    )
    GROUP BY row_id
)
JOIN wide_text USING (row_id)
JOIN (SELECT row_id, customer_id FROM wide) USING (row_id)
