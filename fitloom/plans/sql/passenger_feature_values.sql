-- One row per labelled passenger and feature position, with its value before and after scaling.
WITH labelled AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY survived ORDER BY md5('42:' || passenger_id))
                        <= (count(*) OVER (PARTITION BY survived) + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM passengers WHERE survived IS NOT NULL
), learnt AS (
    SELECT mode(pclass ORDER BY pclass) AS pclass, mode(age ORDER BY age) AS age, mode(sibsp ORDER BY sibsp) AS sibsp,
           mode(parch ORDER BY parch) AS parch, mode(fare ORDER BY fare) AS fare, mode(sex ORDER BY sex) AS sex,
           mode(embarked ORDER BY embarked) AS embarked,
           list_sort(list_distinct(list(sex)))[2:] AS sexes, list_sort(list_distinct(list(embarked)))[2:] AS ports
    FROM labelled WHERE split = 'train'
), cells AS (
    SELECT passenger_id, split, survived, unnest(range(5 + len(sexes) + len(ports))) AS slot,
           unnest([coalesce(p.pclass, l.pclass), coalesce(p.age, l.age), coalesce(p.sibsp, l.sibsp),
                   coalesce(p.parch, l.parch), coalesce(p.fare, l.fare)]
                  || [(v = coalesce(p.sex, l.sex))::DOUBLE FOR v IN sexes]
                  || [(v = coalesce(p.embarked, l.embarked))::DOUBLE FOR v IN ports]) AS raw
    FROM labelled p, learnt l
), ranges AS (
    SELECT slot, min(raw) AS low, coalesce(nullif(max(raw) - low, 0), 1) AS span
    FROM cells WHERE split = 'train' GROUP BY slot
)
SELECT cells.*, (raw - low) / span AS scaled
FROM cells JOIN ranges USING (slot)
