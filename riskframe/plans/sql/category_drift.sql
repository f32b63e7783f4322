SELECT
    *,
    n_train / nullif(sum(n_train) OVER (PARTITION BY feature), 0) AS train_share,
    n_score / nullif(sum(n_score) OVER (PARTITION BY feature), 0) AS score_share,
    n_train = 0 AS is_unseen
FROM (
    SELECT
        feature, category,
        count(*) FILTER (bundle = 'train') AS n_train,
        count(*) FILTER (bundle = 'score') AS n_score
    FROM wide_categories
    GROUP BY ALL
)
