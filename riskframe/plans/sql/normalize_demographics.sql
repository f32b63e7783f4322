SELECT
    bundle, customer_id,
    CASE
        WHEN upper(employment_type) SIMILAR TO 'FT|FULL[ _-]TIME' THEN 'FULLTIME'
        WHEN upper(employment_type) SIMILAR TO 'PT|PART[ _-]TIME' THEN 'PARTTIME'
        WHEN upper(employment_type) SIMILAR TO 'SELF EMP|SELF[ _-]EMPLOYED' THEN 'SELFEMPLOYED'
        ELSE upper(employment_type)
    END AS employment_type,
    e.canonical AS education,
    m.canonical AS marital_status
FROM applicants
LEFT JOIN titles AS e ON e.stored = applicants.education
LEFT JOIN titles AS m ON m.stored = applicants.marital_status
