SELECT model, a::INT AS actual, p::INT AS predicted, count(*) FILTER (label = a AND s.predicted = p) AS n_images
FROM ${judged_scores} s, range(10) AS truths (a), range(10) AS guesses (p)
GROUP BY model, a, p
