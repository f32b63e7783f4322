SELECT bundle, customer_id, * EXCLUDE (bundle, customer_id, extracted_at)
FROM financial
FULL JOIN regional USING (bundle, customer_id)
FULL JOIN credit USING (bundle, customer_id)
FULL JOIN applicants USING (bundle, customer_id)
FULL JOIN loan_details USING (bundle, customer_id)
FULL JOIN applications USING (bundle, customer_id)
