SELECT
    feature, category,
    count(*) FILTER (bundle = 'train' AND defaulted IN (0, 1)) AS n_rows,
    count(*) FILTER (bundle = 'train' AND defaulted = 1) AS n_defaults,
    (n_defaults + 20 * any_value(prior)) / (n_rows + 20) AS encoding
FROM
    wide_categories,
    (SELECT avg(defaulted) AS prior FROM wide WHERE bundle = 'train' AND defaulted IN (0, 1))
GROUP BY feature, category
