SELECT area_id, utc_timestamp::DATE AS utc_date,
       CASE WHEN month(utc_date) BETWEEN 3 AND 5 THEN 'spring' WHEN month(utc_date) BETWEEN 6 AND 8 THEN 'summer'
            WHEN month(utc_date) BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END AS season,
       list(load_actual ORDER BY utc_timestamp) AS load_mw,
       list(solar_generation_actual ORDER BY utc_timestamp) AS solar_mw,
       list(wind_pca ORDER BY utc_timestamp) AS wind_pca
FROM ${power_wind_component}
GROUP BY area_id, utc_date
HAVING count(*) = 24 AND count(DISTINCT hour(utc_timestamp)) = 24
