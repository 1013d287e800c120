WITH readings AS (
    SELECT area_id, utc_timestamp AS at_time, load_actual AS demand, solar_generation_actual AS solar,
           wind_generation_actual AS wind
    FROM ${readings_with_sun}
)
SELECT area_id, at_time::DATE AS utc_date, count(*) AS n_rows,
       first(demand ORDER BY at_time, demand) FILTER (demand IS NOT NULL) AS first_load,
       first(solar ORDER BY at_time, solar) FILTER (solar IS NOT NULL) AS first_solar,
       first(wind ORDER BY at_time, wind) FILTER (wind IS NOT NULL) AS first_wind
FROM readings
GROUP BY ALL
