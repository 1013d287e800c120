WITH tallies AS (
    SELECT image_id, c::INT AS class, count(*)::INT AS n_models, count(*) FILTER (predicted = c)::INT AS n,
           avg(probabilities[c + 1]) AS mean
    FROM ${usable_scores}, range(10) AS classes (c)
    GROUP BY image_id, c
)
SELECT image_id, n_models, list(n ORDER BY class) AS votes, first(class ORDER BY n DESC, class) AS hard_label,
       first(class ORDER BY round(mean, 9) DESC, class) AS soft_label,
       first(mean ORDER BY round(mean, 9) DESC, class) AS soft_probability
FROM tallies
GROUP BY ALL
