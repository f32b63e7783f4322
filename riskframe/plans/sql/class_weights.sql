SELECT *, sqrt(max(class_rows) OVER () / class_rows) AS weight
FROM (
    SELECT customer_id, defaulted AS label, count(*) OVER (PARTITION BY defaulted) AS class_rows
    FROM applications
    WHERE bundle = 'train' AND defaulted IN (0, 1)
)
