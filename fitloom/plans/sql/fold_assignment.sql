SELECT passenger_id, survived, (ntile(10) OVER (ORDER BY passenger_id) - 1)::INT AS plain_fold,
       (ntile(8) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS stratified_fold,
       CASE WHEN row_number() OVER (ORDER BY passenger_id DESC) <= (count(*) OVER () + 9) // 10
            THEN 'val' ELSE 'train' END AS ordered_split
FROM passengers
WHERE survived IS NOT NULL
