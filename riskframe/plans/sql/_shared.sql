-- Named subqueries that the jobs' statements share. DuckDB evaluates only those that are used.
WITH

-- The sources under one key name, with NaN as null.
financial AS (
    SELECT * REPLACE (
        if(isnan(credit_utilization), NULL, credit_utilization) AS credit_utilization,
        if(isnan(debt_to_income_ratio), NULL, debt_to_income_ratio) AS debt_to_income_ratio
    ) RENAME (cust_num AS customer_id)
    FROM financial_ratios
),
regional AS (
    SELECT
        id AS customer_id,
        if(isnan(COLUMNS('_index$|^regional_')), NULL, COLUMNS('_index$|^regional_')),
        previous_zip_code, province, bundle, extracted_at
    FROM geographic_data
),
credit AS (
    SELECT * REPLACE (
        if(isnan(credit_score), NULL, credit_score) AS credit_score,
        if(isnan(num_delinquencies_2yrs), NULL, num_delinquencies_2yrs) AS num_delinquencies_2yrs,
        if(isnan(oldest_credit_line_age), NULL, oldest_credit_line_age) AS oldest_credit_line_age
    ) RENAME (customer_number AS customer_id)
    FROM credit_history
),
applicants AS (
    SELECT * REPLACE (if(isnan(years_employed), NULL, years_employed) AS years_employed)
        RENAME (cust_id AS customer_id)
    FROM demographics
),
applications AS (
    SELECT * REPLACE (if(isnan(random_noise_1), NULL, random_noise_1) AS random_noise_1)
        RENAME (customer_ref AS customer_id)
    FROM application_metadata
),

-- The sources that have money, with amounts in its place.
financial_amounts AS (
    SELECT
        customer_id,
        try_cast(regexp_extract(
            translate(COLUMNS('monthly|^available_credit$|_amount$|_balance$'), '$,', ''),
            '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
        ) AS DOUBLE),
        credit_utilization, debt_to_income_ratio, bundle, extracted_at
    FROM financial
),
applicant_amounts AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(
            translate(annual_income, '$,', ''),
            '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
        ) AS DOUBLE) AS annual_income
    )
    FROM applicants
),
loan_amounts AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(
            translate(loan_amount, '$,', ''),
            '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
        ) AS DOUBLE) AS loan_amount
    )
    FROM loan_details
),

-- The joined sources.
wide AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM (SELECT * EXCLUDE (extracted_at) FROM financial_amounts)
    FULL JOIN (SELECT * EXCLUDE (extracted_at) FROM regional) USING (bundle, customer_id)
    FULL JOIN (SELECT * EXCLUDE (extracted_at) FROM credit) USING (bundle, customer_id)
    FULL JOIN (SELECT * EXCLUDE (extracted_at) FROM applicant_amounts) USING (bundle, customer_id)
    FULL JOIN (SELECT * EXCLUDE (extracted_at) FROM loan_amounts) USING (bundle, customer_id)
    FULL JOIN (SELECT * EXCLUDE (extracted_at) FROM applications) USING (bundle, customer_id)
),

-- Canonical spellings, by stored text.
loan_types AS (
    SELECT
        stored,
        lower(coalesce(stored, 'nan'))
            .regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            .regexp_replace('personal[^\n]*', 'personal', 'g')
            .replace('home loan', 'mortgage')
            .regexp_replace('credit ?card|cc', 'credit_card', 'g') AS canonical
    FROM (SELECT loan_type AS stored FROM loan_details UNION SELECT NULL)
),
titles AS (
    SELECT
        stored,
        regexp_replace(stored, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            .regexp_extract_all('\pL+|\PL+')
            .list_transform(lambda run: upper(run[1]) || lower(run[2:]))
            .array_to_string('') AS canonical
    FROM (SELECT DISTINCT unnest([education, marital_status]) AS stored FROM demographics)
),
wide_text AS (
    SELECT
        row_id, bundle, defaulted, province, e.canonical AS education,
        m.canonical AS marital_status, l.canonical AS loan_type, loan_purpose, sales_channel
    FROM wide
    LEFT JOIN titles AS e ON e.stored = wide.education
    LEFT JOIN titles AS m ON m.stored = wide.marital_status
    JOIN loan_types AS l ON l.stored IS NOT DISTINCT FROM wide.loan_type
),
wide_categories AS (
    FROM wide_text UNPIVOT INCLUDE NULLS (
        category FOR feature IN (COLUMNS(* EXCLUDE (row_id, bundle, defaulted)))
    )
),

-- One row per joined row and numeric column, and that column's statistics in the bundle.
wide_values AS MATERIALIZED (
    FROM (
        SELECT row_id, bundle, customer_id, defaulted, COLUMNS(* EXCLUDE (
            row_id, bundle, customer_id, defaulted, loan_officer_id, application_id,
            previous_zip_code, province, education, marital_status, employment_type, loan_type,
            loan_purpose, sales_channel, account_status_code, marketing_campaign,
            preferred_contact, referral_code
        ))::DOUBLE
        FROM wide
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, bundle, customer_id, defaulted)))
    )
),
fences AS (
    SELECT
        bundle, column_name, n_values, median,
        CASE WHEN isfinite(low) AND isfinite(high) THEN low END AS q1,
        CASE WHEN isfinite(low) AND isfinite(high) THEN high END AS q3,
        q1 - 3 * (q3 - q1) AS lower_fence,
        q3 + 3 * (q3 - q1) AS upper_fence
    FROM (
        SELECT
            bundle, column_name, count(value) AS n_values, median(value) AS median,
            quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high
        FROM wide_values
        GROUP BY ALL
    )
),
cleaned_values AS MATERIALIZED (
    SELECT
        row_id, bundle, customer_id, defaulted, column_name,
        CASE
            WHEN value < lower_fence THEN lower_fence
            WHEN value > upper_fence THEN upper_fence
            ELSE value
        END AS clipped,
        coalesce(clipped, if(column_name = 'num_delinquencies_2yrs', 0, median)) AS filled,
        CASE
            WHEN bundle <> 'train' THEN NULL
            WHEN defaulted IN (0, 1) THEN defaulted
            ELSE (
                SELECT floor(median(defaulted))::INT FROM wide
                WHERE bundle = 'train' AND defaulted IN (0, 1)
            )
        END AS label
    FROM wide_values JOIN fences USING (bundle, column_name)
),

-- Every possible feature in order, and the inputs of the derived ones.
derived_inputs (feature, inputs) AS (
    VALUES
        ('debt_burden', ['existing_monthly_debt', 'monthly_payment', 'annual_income']),
        ('credit_pressure', ['credit_utilization', 'debt_to_income_ratio']),
        ('payment_stress', ['monthly_payment', 'monthly_free_cash_flow']),
        ('credit_efficiency', ['credit_score', 'credit_utilization']),
        ('delinquency_severity', ['num_delinquencies_2yrs', 'debt_to_income_ratio'])
),
features AS (
    SELECT
        column_name, place,
        CASE
            WHEN column_name IN (SELECT feature FROM derived_inputs) THEN 'derived'
            WHEN column_name IN (
                'province', 'education', 'marital_status', 'loan_type', 'loan_purpose',
                'sales_channel'
            ) THEN 'categorical'
            ELSE 'numeric'
        END AS kind
    FROM unnest([
        'monthly_income', 'existing_monthly_debt', 'monthly_payment', 'monthly_free_cash_flow',
        'available_credit', 'credit_usage_amount', 'total_debt_amount',
        'total_monthly_debt_payment', 'credit_utilization', 'debt_to_income_ratio', 'province',
        'credit_score', 'num_delinquencies_2yrs', 'num_bankruptcies', 'num_accounts',
        'num_open_accounts', 'age', 'annual_income', 'education', 'marital_status',
        'years_employed', 'num_dependents', 'loan_amount', 'loan_type', 'term_months',
        'loan_purpose', 'sales_channel', 'debt_burden', 'credit_pressure', 'payment_stress',
        'credit_efficiency', 'delinquency_severity'
    ]) WITH ORDINALITY AS names (column_name, place)
),

-- Feature selection per bundle: on all rows (held_out -1), and without each fifth of the customers.
samples AS MATERIALIZED (
    SELECT bundle, held_out::INT AS held_out, row_id, column_name, place, filled, label
    FROM cleaned_values JOIN features USING (column_name), range(-1, 5) AS parts (held_out)
    WHERE held_out = -1
        OR (bundle = 'train' AND held_out IS DISTINCT FROM (customer_id % 5 + 5) % 5)
),
label_corr AS (
    -- Rounded, so that identical columns tie.
    SELECT
        bundle, held_out, column_name,
        round(abs(nullif(corr(filled, label), 'NaN')), 12) AS abs_corr
    FROM samples
    GROUP BY ALL
),
collinear AS (
    SELECT
        pairs.*, a.abs_corr AS label_corr_a, b.abs_corr AS label_corr_b,
        if(pairs.bundle <> 'train' OR a.abs_corr < b.abs_corr, col_a, col_b) AS dropped
    FROM (
        SELECT
            bundle, held_out, a.column_name AS col_a, b.column_name AS col_b,
            abs(nullif(corr(a.filled, b.filled), 'NaN')) AS abs_corr
        FROM samples AS a JOIN samples AS b USING (bundle, held_out, row_id)
        WHERE a.place < b.place
        GROUP BY ALL
    ) AS pairs
    JOIN label_corr AS a USING (bundle, held_out)
    JOIN label_corr AS b USING (bundle, held_out)
    WHERE pairs.abs_corr > 0.9 AND a.column_name = col_a AND b.column_name = col_b
),
numeric_fates AS (
    SELECT
        label_corr.*,
        CASE WHEN lost THEN 'collinear' WHEN abs_corr < 0.05 THEN 'weak' ELSE 'kept' END AS fate
    FROM label_corr
    LEFT JOIN (
        SELECT DISTINCT bundle, held_out, dropped AS column_name, true AS lost FROM collinear
    ) USING (bundle, held_out, column_name)
),
fates AS MATERIALIZED (
    SELECT bundle, column_name, fate FROM numeric_fates WHERE held_out = -1
    UNION ALL
    SELECT bundle, feature, if(bool_and(fate = 'kept'), 'kept', 'skipped')
    FROM derived_inputs JOIN numeric_fates ON column_name IN inputs AND held_out = -1
    GROUP BY bundle, feature
    UNION ALL
    SELECT bundle, column_name, 'kept'
    FROM features, (SELECT DISTINCT bundle FROM wide)
    WHERE kind = 'categorical'
),
kept AS (
    SELECT
        bundle, column_name,
        (row_number() OVER (PARTITION BY bundle ORDER BY place) - 1)::INT AS feature_index
    FROM fates JOIN features USING (column_name)
    WHERE fate = 'kept'
),

-- The values of the numeric and derived features that each bundle keeps by its own statistics.
derived_values AS (
    FROM (
        SELECT
            row_id, bundle,
            (existing_monthly_debt + monthly_payment) / (annual_income / 12 + 1) AS debt_burden,
            credit_utilization * debt_to_income_ratio AS credit_pressure,
            monthly_payment / (monthly_free_cash_flow + 1) AS payment_stress,
            credit_score / (credit_utilization + 0.01) AS credit_efficiency,
            num_delinquencies_2yrs * debt_to_income_ratio AS delinquency_severity
        FROM cleaned_values PIVOT (
            first(filled) FOR column_name IN (
                existing_monthly_debt, monthly_payment, annual_income, credit_utilization,
                debt_to_income_ratio, monthly_free_cash_flow, credit_score, num_delinquencies_2yrs
            )
            GROUP BY row_id, bundle
        )
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, bundle))))
),
feature_values AS (
    SELECT
        row_id, bundle, column_name,
        if(
            isfinite(value), value,
            median(value) FILTER (isfinite(value)) OVER (PARTITION BY bundle, column_name)
        ) AS value
    FROM (
        FROM derived_values
        UNION ALL
        SELECT row_id, bundle, column_name, filled FROM cleaned_values
    )
    SEMI JOIN kept USING (bundle, column_name)
),

-- The logged predictions that have an outcome and a probability, and their quality by fold.
scores AS (
    SELECT *, (prob > 0.5)::INT AS predicted
    FROM holdout_scores
    WHERE outcome IN (0, 1) AND prob BETWEEN 0 AND 1
),
fold_quality AS (
    SELECT
        scorecard, fold, count(*) AS n_rows, sum(outcome)::BIGINT AS n_defaults,
        (sum(outcome * mid_rank) - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * (n_rows - n_defaults), 0) AS auc,
        avg((predicted = outcome)::INT) AS accuracy
    FROM (
        SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
        FROM scores
        WHERE fold IS NOT NULL
        WINDOW ranked AS (PARTITION BY scorecard, fold ORDER BY prob)
    )
    GROUP BY scorecard, fold
)
