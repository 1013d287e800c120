WITH RECURSIVE blobs AS MATERIALIZED (
    SELECT x1, x2, label FROM plane_points WHERE dataset = 'blobs' AND x1 + x2 + label IS NOT NULL
), path (iteration, cost, theta0, theta1, theta2) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT iteration + 1, avg(-ln(if(label = 1, p, 1 - p))), theta0 - 0.01 * avg(p - label),
           theta1 - 0.01 * avg((p - label) * x1), theta2 - 0.01 * avg((p - label) * x2)
    FROM (SELECT *, 1 / (1 + exp(-(theta0 + theta1 * x1 + theta2 * x2))) AS p FROM path, blobs WHERE iteration < 300)
    GROUP BY iteration, theta0, theta1, theta2
)
SELECT * FROM path WHERE iteration > 0
