WITH
f AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM financial_amounts
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
),
r AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM regional
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
),
c AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM credit
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
),
d AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM applicant_amounts
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
),
l AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM loan_amounts
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
),
a AS (
    SELECT DISTINCT ON (bundle, customer_id) * FROM applications
    ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    bundle, customer_id, * EXCLUDE (bundle, customer_id, extracted_at),
    list_count([f.bundle, r.bundle, c.bundle, d.bundle, l.bundle, a.bundle])::INT AS n_sources
FROM f
FULL JOIN r USING (bundle, customer_id)
FULL JOIN c USING (bundle, customer_id)
FULL JOIN d USING (bundle, customer_id)
FULL JOIN l USING (bundle, customer_id)
FULL JOIN a USING (bundle, customer_id)
WHERE customer_id IS NOT NULL
