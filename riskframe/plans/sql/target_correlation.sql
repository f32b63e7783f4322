SELECT
    *,
    coalesce(abs_corr < 0.05, false) AS is_weak,
    row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, column_name)::INT AS corr_rank
FROM (
    SELECT column_name, round(abs(nullif(corr(filled, label), 'NaN')), 12) AS abs_corr
    FROM cleaned_values
    WHERE bundle = 'train'
    GROUP BY ALL
)
