WITH stacked AS (
    SELECT country, measure, if(isnan(raw), NULL, raw) AS value
    FROM power_readings UNPIVOT INCLUDE NULLS (raw FOR measure IN (COLUMNS('load|price|solar|wind')))
)
SELECT country, measure, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM stacked
GROUP BY ALL
