-- The first principal axis is found by power iteration on the correlation matrix.
WITH RECURSIVE hours AS (
    SELECT *, wind_generation_actual AS a, wind_onshore_generation_actual AS b, wind_offshore_generation_actual AS c
    FROM ${power_clean_hours}
), fit AS MATERIALIZED (
    SELECT avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, stddev_pop(a) AS sa, stddev_pop(b) AS sb, stddev_pop(c) AS sc,
           corr(a, b) AS ab, corr(a, c) AS ac, corr(b, c) AS bc
    FROM hours WHERE a + b + c IS NOT NULL
), axis (step, x, y, z) AS (
    SELECT 0, 1::DOUBLE, 1::DOUBLE, 1::DOUBLE
    UNION ALL
    SELECT step + 1, x + ab * y + ac * z, ab * x + y + bc * z, ac * x + bc * y + z FROM axis, fit WHERE step < 200
)
SELECT area_id, utc_timestamp, load_actual, solar_generation_actual,
       (x * (a - ma) / sa + y * (b - mb) / sb + z * (c - mc) / sc) / sqrt(x * x + y * y + z * z) AS wind_pca
FROM hours, fit, axis
WHERE step = 200
