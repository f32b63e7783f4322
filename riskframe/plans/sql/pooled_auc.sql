SELECT
    scorecard,
    count(*) FILTER (outcome = 1) AS n_defaults,
    count(*) FILTER (outcome = 0) AS n_non_defaults,
    (sum(outcome * mid_rank) - n_defaults * (n_defaults + 1) / 2)
        / nullif(n_defaults * n_non_defaults, 0) AS auc
FROM (
    SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
    FROM scores
    WINDOW ranked AS (PARTITION BY scorecard ORDER BY prob)
)
GROUP BY scorecard
