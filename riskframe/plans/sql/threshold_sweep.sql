SELECT *, row_number() OVER (PARTITION BY scorecard ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT
        scorecard,
        pct::INT AS threshold_pct,
        count(*) FILTER (outcome = 1 AND prob >= pct / 100) AS tp,
        count(*) FILTER (outcome = 0 AND prob >= pct / 100) AS fp,
        count(*) FILTER (outcome = 1) - tp AS fn,
        count(*) FILTER (outcome = 0) - fp AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM scores, range(1, 100) AS cut_offs (pct)
    GROUP BY scorecard, pct
)
