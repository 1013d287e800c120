WITH stacked AS ${biopsy_feature_values}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       covar_samp(a.value, b.value) AS covariance, nullif(corr(a.value, b.value), 'NaN') AS pearson
FROM stacked a JOIN stacked b USING (biopsy_id)
GROUP BY ALL
