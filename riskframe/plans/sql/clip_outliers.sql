SELECT * EXCLUDE (row_id, defaulted), defaulted
FROM (FROM cleaned_values WHERE bundle = 'train') PIVOT (
    first(clipped) FOR column_name IN (
        monthly_income, existing_monthly_debt, monthly_payment, monthly_free_cash_flow,
        available_credit, credit_usage_amount, total_debt_amount, total_monthly_debt_payment,
        revolving_balance, credit_utilization, debt_to_income_ratio, cost_of_living_index,
        housing_price_index, regional_median_income, regional_median_rent,
        regional_unemployment_rate, credit_score, num_delinquencies_2yrs, oldest_credit_line_age,
        num_collections, num_inquiries_6mo, recent_inquiry_count, num_bankruptcies, num_accounts,
        num_open_accounts, age, annual_income, years_employed, num_dependents, loan_amount,
        term_months, account_open_year, application_day_of_week, application_hour,
        num_customer_service_calls, random_noise_1
    )
    GROUP BY row_id, customer_id, defaulted
)
