WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY md5('42:' || area_id || ':' || utc_date)) AS place,
           (3 * count(*) OVER (PARTITION BY season) + 9) // 10 AS held_out
    FROM ${power_daily_sequences}
    WHERE list_count(load_mw || solar_mw || wind_pca) = 72
), cells AS (
    SELECT area_id, utc_date, season,
           CASE WHEN place <= (held_out + 1) // 2 THEN 'test' WHEN place <= held_out THEN 'val'
                ELSE 'train' END AS split,
           unnest(range(72)) AS slot,
           unnest(flatten([[load_mw[h], solar_mw[h], wind_pca[h]] FOR h IN range(1, 25)])) AS value
    FROM days
), scaling AS (
    SELECT slot, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM cells WHERE split = 'train' GROUP BY slot
)
SELECT area_id, utc_date, season, list_position(['fall', 'spring', 'summer', 'winter'], season) - 1 AS label, split,
       list((value - mean) / deviation ORDER BY slot) AS features
FROM cells JOIN scaling USING (slot)
GROUP BY ALL
