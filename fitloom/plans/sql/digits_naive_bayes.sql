WITH cells AS ${small_digit_pixels}, overall AS (
    SELECT 1e-9 * max(spread) AS added, max(n) AS n_train
    FROM (SELECT var_pop(value) AS spread, count(*) AS n FROM cells WHERE split = 'train' GROUP BY slot)
), fit AS (
    SELECT slot, label AS predicted, count(*) / n_train AS class_share,
           avg(value) AS mean, var_pop(value) + added AS spread
    FROM cells, overall WHERE split = 'train' GROUP BY slot, label, n_train, added
)
SELECT image_id, label, predicted,
       ln(class_share) - sum(ln(2 * pi() * spread) + (value - mean) ** 2 / spread) / 2 AS log_score
FROM cells JOIN fit USING (slot)
WHERE split = 'test'
GROUP BY image_id, label, predicted, class_share
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY log_score DESC, predicted) = 1
