SELECT scorecard, fold, n_rows, n_defaults, auc, accuracy
FROM fold_quality
