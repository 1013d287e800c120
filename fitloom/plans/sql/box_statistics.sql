WITH stacked AS (
    SELECT feature, value
    FROM ${admissions_csv_ingest}
    UNPIVOT (value FOR feature IN (gre_score, toefl_score, university_rating, sop, lor, cgpa, research))
), judged AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS q2,
           quantile_cont(value, 0.75) OVER w AS q3,
           greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM stacked
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, q1, q2, q3, least(q1, min(value) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT is_outlier)) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
FROM judged
GROUP BY feature, q1, q2, q3
