WITH scaled AS (
    SELECT image_id, label, slot, (value - avg(value) OVER w) / coalesce(nullif(stddev_pop(value) OVER w, 0), 1) AS z
    FROM ${small_digit_pixels}
    WHERE split = 'train'
    WINDOW w AS (PARTITION BY slot)
), digits AS (
    SELECT image_id, label, list(z ORDER BY slot) AS v, ntile(7) OVER (PARTITION BY label ORDER BY image_id) AS fold
    FROM scaled GROUP BY image_id, label
), neighbours AS (
    SELECT a.image_id, a.fold, a.label, b.label AS vote,
           row_number() OVER (PARTITION BY a.image_id ORDER BY round(list_distance(a.v, b.v), 9), b.image_id) AS place
    FROM digits a JOIN digits b ON a.fold <> b.fold
    QUALIFY place <= 19
), verdicts AS (
    SELECT k, fold, (vote = label)::INT AS is_right
    FROM neighbours JOIN range(1, 20) AS ks (k) ON place <= k
    GROUP BY k, image_id, fold, label, vote
    QUALIFY row_number() OVER (PARTITION BY k, image_id ORDER BY count(*) DESC, vote) = 1
)
SELECT k::INT AS k, avg(accuracy) AS cv_accuracy,
       row_number() OVER (ORDER BY round(cv_accuracy, 9) DESC, k) = 1 AS is_best
FROM (SELECT k, avg(is_right) AS accuracy FROM verdicts GROUP BY k, fold)
GROUP BY k
