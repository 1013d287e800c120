WITH stacked AS (
    SELECT * FROM ${biopsy_feature_values} WHERE diagnosis IS NOT NULL
), ranges AS (
    SELECT feature, diagnosis, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS lo, max(value) + pad AS hi
    FROM stacked GROUP BY feature, diagnosis
)
SELECT feature, diagnosis, b::INT AS bin, lo + b * (hi - lo) / 40 AS bin_low, lo + (b + 1) * (hi - lo) / 40 AS bin_high,
       count(*) FILTER (b = least(39, floor(40 * (value - lo) / (hi - lo) + 1e-9))) AS n_values
FROM stacked JOIN ranges USING (feature, diagnosis), range(40) AS bins (b)
GROUP BY feature, diagnosis, b, lo, hi
