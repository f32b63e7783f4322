SELECT
    scorecard,
    scored_at::DATE AS score_date,
    count(*) AS n_scored,
    count(*) FILTER (prob >= 0.5) AS n_flagged,
    100 * n_flagged / n_scored AS pct_flagged,
    count(*) FILTER (outcome = 1 AND prob >= 0.5) AS tp,
    count(*) FILTER (outcome = 0 AND prob >= 0.5) AS fp,
    count(*) FILTER (outcome = 1 AND prob < 0.5) AS fn,
    count(*) FILTER (outcome = 0 AND prob < 0.5) AS tn
FROM (SELECT DISTINCT * FROM holdout_scores WHERE prob BETWEEN 0 AND 1)
GROUP BY scorecard, score_date
