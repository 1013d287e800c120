WITH stacked AS (
    SELECT * FROM (SELECT survived, COLUMNS('pclass|sex|sibsp|parch|embarked')::VARCHAR FROM passengers)
    UNPIVOT (category FOR feature IN (pclass, sex, sibsp, parch, embarked))
    WHERE survived IS NOT NULL
), shares AS (
    SELECT feature, category,
           count(*) OVER (PARTITION BY feature, category, survived)
               / count(*) OVER (PARTITION BY feature, category) AS p,
           count(*) OVER (PARTITION BY feature, survived) / count(*) OVER (PARTITION BY feature) AS overall
    FROM stacked
)
SELECT feature, category, count(*) AS n_rows, 1 - favg(p) AS gini, favg(log2(1 / p)) AS entropy,
       sum(fsum(log2(p / overall))) OVER w / sum(count(*)) OVER w AS information_gain
FROM shares
GROUP BY feature, category
WINDOW w AS (PARTITION BY feature)
