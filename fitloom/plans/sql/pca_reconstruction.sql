-- In two dimensions the first principal axis has a closed form.
WITH pairs AS (
    SELECT biopsy_id, mean_radius AS a, mean_perimeter AS b FROM biopsies WHERE a + b IS NOT NULL
), axis AS (
    SELECT avg(a) AS ma, avg(b) AS mb, atan2(2 * covar_pop(a, b), var_pop(a) - var_pop(b)) / 2 AS angle,
           sign(if(abs(sin(angle)) > abs(cos(angle)), sin(angle), cos(angle))) AS facing,
           facing * cos(angle) AS x, facing * sin(angle) AS y
    FROM pairs
)
SELECT biopsy_id, (a - ma) * x + (b - mb) * y AS score, ma + score * x AS restored_radius,
       mb + score * y AS restored_perimeter, (a - restored_radius) ** 2 + (b - restored_perimeter) ** 2 AS squared_error
FROM pairs, axis
