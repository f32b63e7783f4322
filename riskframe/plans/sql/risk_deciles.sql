SELECT
    scorecard, decile,
    count(*) AS n_rows,
    sum(outcome)::BIGINT AS n_defaults,
    avg(prob) AS mean_prob,
    avg(outcome) AS default_rate,
    sum(sum(outcome)) OVER (PARTITION BY scorecard ORDER BY decile)
        / nullif(sum(sum(outcome)) OVER (PARTITION BY scorecard), 0) AS caught_share
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY scorecard ORDER BY prob DESC) - 1 AS n_higher,
        (1 + 10 * n_higher // count(*) OVER (PARTITION BY scorecard))::INT AS decile
    FROM scores
)
GROUP BY scorecard, decile
