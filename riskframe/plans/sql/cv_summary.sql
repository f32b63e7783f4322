SELECT
    scorecard,
    count(*)::INT AS n_folds,
    count(auc)::INT AS n_auc_folds,
    avg(auc) AS mean_auc,
    stddev_pop(auc) AS std_auc,
    avg(accuracy) AS mean_accuracy,
    stddev_pop(accuracy) AS std_accuracy
FROM fold_quality
GROUP BY scorecard
