SELECT
    scorecard,
    count(*) FILTER (prob BETWEEN 0 AND 1) AS n_scored,
    count(*) - n_scored AS n_failed,
    count(*) FILTER (prob BETWEEN 0.5 AND 1) AS n_predicted_defaults,
    100 * n_predicted_defaults / nullif(n_scored, 0) AS pct_predicted_defaults
FROM holdout_scores
GROUP BY scorecard
