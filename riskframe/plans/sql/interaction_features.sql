SELECT
    bundle, customer_id,
    (existing_monthly_debt + monthly_payment) / nullif(annual_income / 12 + 1, 0) AS debt_burden,
    credit_utilization * debt_to_income_ratio AS credit_pressure,
    monthly_payment / nullif(monthly_free_cash_flow + 1, 0) AS payment_stress,
    credit_score / nullif(credit_utilization + 0.01, 0) AS credit_efficiency,
    num_delinquencies_2yrs * debt_to_income_ratio AS delinquency_severity
FROM (
    SELECT
        bundle, customer_id,
        nullif(nullif(COLUMNS('monthly|income|^credit_|delinquencies'), 'inf'), '-inf')
    FROM financial_amounts
    FULL JOIN credit USING (bundle, customer_id)
    FULL JOIN applicant_amounts USING (bundle, customer_id)
)
