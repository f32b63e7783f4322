SELECT column_name, kind, fate, feature_index
FROM fates JOIN features USING (column_name) LEFT JOIN kept USING (bundle, column_name)
WHERE bundle = 'train'
UNION ALL
SELECT unnest(['application_id', 'loan_officer_id']), 'id', 'listed', NULL
UNION ALL
SELECT unnest([
    'account_status_code', 'employment_type', 'marketing_campaign', 'preferred_contact',
    'previous_zip_code', 'referral_code'
]), 'categorical', 'listed', NULL
UNION ALL
SELECT DISTINCT column_name, 'numeric', 'listed', NULL
FROM fences ANTI JOIN features USING (column_name)
