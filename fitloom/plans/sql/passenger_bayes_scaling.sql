WITH cells AS (
    SELECT * FROM ${passenger_feature_values} UNPIVOT (value FOR variant IN (raw, scaled))
), floors AS (
    SELECT DISTINCT variant, 1e-9 * max(var_pop(value)) OVER (PARTITION BY variant) AS added
    FROM cells WHERE split = 'train' GROUP BY variant, slot
), fit AS (
    SELECT variant, slot, survived AS class, count(*) AS members, avg(value) AS mean, var_pop(value) + added AS spread
    FROM cells JOIN floors USING (variant) WHERE split = 'train' GROUP BY variant, slot, survived, added
), chosen AS (
    SELECT variant, passenger_id, survived, class,
           ln(members) - sum(ln(spread) + (value - mean) ** 2 / spread) / 2 AS score
    FROM cells JOIN fit USING (variant, slot)
    WHERE split = 'test'
    GROUP BY variant, passenger_id, survived, class, members
    QUALIFY row_number() OVER (PARTITION BY variant, passenger_id ORDER BY score DESC, class) = 1
)
SELECT variant, count(*) AS n_test, count(*) FILTER (class = 1) AS n_flagged,
       count(*) FILTER (class = survived) AS n_correct, n_correct / n_test AS accuracy
FROM chosen
GROUP BY variant
