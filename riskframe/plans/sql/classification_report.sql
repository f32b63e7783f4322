WITH classes AS (
    SELECT
        scorecard, class_name,
        count(*) FILTER (outcome = class) AS support,
        count(*) FILTER (outcome = class AND predicted = class) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM scores, (VALUES (0, 'No Default'), (1, 'Default')) AS names (class, class_name)
    GROUP BY scorecard, class_name
)
SELECT scorecard, class_name, p AS precision, r AS recall, f1, support FROM classes
UNION ALL
SELECT scorecard, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY scorecard
UNION ALL
SELECT scorecard, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY scorecard
UNION ALL
SELECT
    scorecard, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY scorecard
