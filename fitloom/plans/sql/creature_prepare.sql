WITH filled AS (
    SELECT creature_id, is_legendary, type1,
           [hp, attack, defense, sp_attack, sp_defense, speed, coalesce(height_m, avg(height_m) OVER ()),
            coalesce(weight_kg, avg(weight_kg) OVER ()), coalesce(percentage_male, median(percentage_male) OVER ())]
               AS numbers
    FROM creatures
), complete AS (
    SELECT *, list_sort(list(DISTINCT type1) OVER ()) AS kinds,
           CASE WHEN row_number() OVER (PARTITION BY is_legendary ORDER BY md5('42:' || creature_id))
                     <= (count(*) OVER (PARTITION BY is_legendary) + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM filled
    WHERE list_count(numbers) = 9 AND type1 IS NOT NULL AND is_legendary IS NOT NULL
), cells AS (
    SELECT creature_id, split, is_legendary, unnest(range(9 + len(kinds))) AS slot,
           unnest(numbers || [(kind = type1)::DOUBLE FOR kind IN kinds]) AS value
    FROM complete
), scaling AS (
    SELECT slot, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM cells WHERE split = 'train' GROUP BY slot
)
SELECT creature_id, split, is_legendary, list((value - mean) / deviation ORDER BY slot) AS features
FROM cells JOIN scaling USING (slot)
GROUP BY ALL
