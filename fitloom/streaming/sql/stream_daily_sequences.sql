SELECT area_id, utc_timestamp::DATE AS utc_date, count(*) AS n_rows,
       count(DISTINCT hour(utc_timestamp))::INT AS n_hours, n_rows = 24 AND n_hours = 24 AS is_complete,
       CASE WHEN is_complete THEN list(load_actual ORDER BY utc_timestamp) END AS load_mw,
       CASE WHEN is_complete THEN list(solar_generation_actual ORDER BY utc_timestamp) END AS solar_mw,
       CASE WHEN is_complete THEN list(wind_generation_actual ORDER BY utc_timestamp) END AS wind_mw
FROM ${power_clean_hours}
GROUP BY area_id, utc_date
