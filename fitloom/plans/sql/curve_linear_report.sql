WITH line AS (
    SELECT count(*) AS n_train, coalesce(nullif(regr_slope(y_train, x_train), 'NaN'), 0) AS slope,
           avg(y_train) - slope * avg(x_train) AS intercept
    FROM curve_points WHERE x_train + y_train IS NOT NULL
)
SELECT n_train, count(*) AS n_test, slope, intercept, avg((intercept + slope * x_test - y_test) ** 2) AS mse,
       sqrt(mse) AS rmse, avg(abs(intercept + slope * x_test - y_test)) AS mae,
       1 - mse / nullif(var_pop(y_test), 0) AS r2
FROM curve_points, line
WHERE x_test + y_test IS NOT NULL
GROUP BY n_train, slope, intercept
