WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, loan_type
    FROM loan_details
    WHERE bundle = 'train'
    ORDER BY extracted_at DESC, loan_type DESC NULLS LAST
)
SELECT
    scorecard,
    canonical AS loan_type,
    count(*) AS n_rows,
    sum(outcome)::BIGINT AS n_defaults,
    (sum(outcome * mid_rank) - n_defaults * (n_defaults + 1) / 2)
        / nullif(n_defaults * (n_rows - n_defaults), 0) AS auc,
    coalesce(avg(outcome) FILTER (predicted = 1), 0) AS precision,
    coalesce(avg(predicted) FILTER (outcome = 1), 0) AS recall
FROM (
    SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
    FROM scores
    LEFT JOIN latest USING (customer_id)
    JOIN loan_types ON stored IS NOT DISTINCT FROM loan_type
    WINDOW ranked AS (PARTITION BY scorecard, canonical ORDER BY prob)
)
GROUP BY scorecard, canonical
