WITH
texts AS (
    FROM (SELECT COLUMNS('monthly|^available_credit$|_amount$|_balance$') FROM financial)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'annual_income', annual_income FROM demographics
    UNION ALL SELECT 'loan_amount', loan_amount FROM loan_details
),
parsed AS (
    SELECT
        column_name, text,
        try_cast(regexp_extract(
            translate(text, '$,', ''),
            '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
        ) AS DOUBLE) AS amount,
        text IS NOT NULL AND amount IS NULL AS failed,
        count(*) OVER (PARTITION BY column_name, text) AS n
    FROM texts
)
SELECT
    column_name,
    count(*) - count(text) AS n_null,
    count(*) FILTER (isfinite(amount)) AS n_finite,
    count(*) FILTER (isinf(amount)) AS n_infinite,
    count(*) FILTER (failed) AS n_failed,
    first(text ORDER BY n DESC, text) FILTER (failed) AS top_failure,
    coalesce(max(n) FILTER (failed), 0) AS top_failure_rows
FROM parsed
GROUP BY column_name
