SELECT scorecard, customer_id, prob, (prob >= 0.5)::INT AS "default"
FROM holdout_scores
WHERE prob BETWEEN 0 AND 1
