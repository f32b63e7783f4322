WITH observed AS (
    SELECT row_id, column_name, place, if(isfinite(value), value, NULL) AS value
    FROM wide_values JOIN features USING (column_name)
    WHERE bundle = 'train'
    UNION ALL
    SELECT row_id, 'defaulted', 1000, if(defaulted IN (0, 1), defaulted, NULL) FROM wide
)
SELECT
    a.column_name AS col_a,
    b.column_name AS col_b,
    count(a.value + b.value) AS n_rows,
    abs(nullif(corr(a.value, b.value), 'NaN')) AS abs_corr
FROM observed AS a JOIN observed AS b USING (row_id)
WHERE a.place < b.place
GROUP BY ALL
