WITH shuffled AS (
    SELECT creature_id, is_legendary, count(*) OVER (PARTITION BY is_legendary) AS class_rows,
           row_number() OVER (PARTITION BY is_legendary ORDER BY md5('42:' || creature_id)) AS place,
           (3 * class_rows + 9) // 10 AS held_out
    FROM creatures WHERE is_legendary IS NOT NULL
)
SELECT creature_id, is_legendary, class_rows,
       CASE WHEN place <= (held_out + 1) // 2 THEN 'test' WHEN place <= held_out THEN 'val' ELSE 'train' END AS split
FROM shuffled
