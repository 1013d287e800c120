SELECT column_name, category, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS frequency_rank
FROM (SELECT name, classification, type1, is_legendary::VARCHAR AS is_legendary FROM creatures)
UNPIVOT (category FOR column_name IN (name, classification, type1, is_legendary))
GROUP BY column_name, category
