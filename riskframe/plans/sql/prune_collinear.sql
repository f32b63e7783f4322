SELECT col_a, col_b, abs_corr, label_corr_a, label_corr_b, dropped
FROM collinear
WHERE bundle = 'train' AND held_out = -1
