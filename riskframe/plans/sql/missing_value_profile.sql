SELECT bundle, column_name, n_rows, n_rows - n_present AS n_missing, median
FROM (
    FROM (
        SELECT bundle, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id, bundle, customer_id)))
        FROM wide
        GROUP BY bundle
    ) UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (bundle, n_rows))))
)
LEFT JOIN fences USING (bundle, column_name)
