SELECT bundle, * EXCLUDE (credit_utilization, debt_to_income_ratio, bundle, extracted_at)
FROM financial_amounts
