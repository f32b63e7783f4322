SELECT
    class_name,
    count(row_id) AS n_rows,
    100 * count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS pct,
    count(DISTINCT customer_id) AS n_customers
FROM (VALUES (0, 'No Default'), (1, 'Default'), (-1, 'Unknown')) AS classes (class, class_name)
LEFT JOIN wide ON bundle = 'train' AND class = if(defaulted IN (0, 1), defaulted, -1)
GROUP BY class_name
