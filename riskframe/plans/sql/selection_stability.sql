SELECT held_out, column_name AS feature, abs_corr, fate
FROM numeric_fates
WHERE held_out >= 0
