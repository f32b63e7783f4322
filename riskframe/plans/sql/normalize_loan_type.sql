SELECT bundle, customer_id, stored AS raw_loan_type, canonical AS loan_type
FROM loan_details JOIN loan_types ON stored IS NOT DISTINCT FROM loan_details.loan_type
