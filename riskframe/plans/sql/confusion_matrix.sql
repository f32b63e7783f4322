SELECT
    scorecard,
    count(*) FILTER (outcome = 0 AND predicted = 0) AS tn,
    count(*) FILTER (outcome = 0 AND predicted = 1) AS fp,
    count(*) FILTER (outcome = 1 AND predicted = 0) AS fn,
    count(*) FILTER (outcome = 1 AND predicted = 1) AS tp
FROM scores
GROUP BY scorecard
