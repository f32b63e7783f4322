SELECT dropped, col_b AS partner, abs_corr
FROM collinear
WHERE bundle = 'score'
