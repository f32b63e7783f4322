SELECT DISTINCT
    scorecard,
    prob AS threshold,
    sum(outcome) OVER at_or_above::BIGINT AS tp,
    sum(1 - outcome) OVER at_or_above::BIGINT AS fp,
    tp / nullif(sum(outcome) OVER (PARTITION BY scorecard), 0) AS tpr,
    fp / nullif(sum(1 - outcome) OVER (PARTITION BY scorecard), 0) AS fpr
FROM scores
WINDOW at_or_above AS (PARTITION BY scorecard ORDER BY prob DESC)
