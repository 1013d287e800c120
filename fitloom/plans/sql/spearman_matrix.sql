WITH complete AS MATERIALIZED (
    SELECT row_number() OVER () AS reading, COLUMNS('_actual')
    FROM ${readings_with_sun}
    WHERE COLUMNS('_actual') IS NOT NULL
), ranked AS (
    SELECT reading, measure,
           rank() OVER (PARTITION BY measure ORDER BY value)
               + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS r
    FROM complete UNPIVOT (value FOR measure IN (COLUMNS('_actual')))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n_rows, nullif(corr(a.r, b.r), 'NaN') AS spearman
FROM ranked a JOIN ranked b USING (reading)
GROUP BY ALL
