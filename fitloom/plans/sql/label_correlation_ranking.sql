WITH complete AS (
    SELECT * FROM ${biopsy_feature_values} QUALIFY count(diagnosis) OVER (PARTITION BY biopsy_id) = 30
)
SELECT feature, nullif(corr(value, diagnosis), 'NaN') AS pearson,
       row_number() OVER (ORDER BY round(abs(pearson), 9) DESC NULLS LAST, feature)::INT AS strength_rank,
       coalesce(abs(pearson) > 0.6, false) AS is_selected
FROM complete
GROUP BY feature
