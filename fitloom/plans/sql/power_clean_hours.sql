SELECT area_id, utc_timestamp, load_actual,
       coalesce(solar_generation_actual, CASE WHEN sun_altitude < 0 THEN 0 END) AS solar_generation_actual,
       wind_generation_actual, wind_onshore_generation_actual, wind_offshore_generation_actual,
       r.solar_generation_actual IS NULL AND sun_altitude < 0 AS solar_filled
FROM ${readings_with_sun} r
WHERE coalesce(load_actual, r.solar_generation_actual, wind_generation_actual,
               wind_onshore_generation_actual, wind_offshore_generation_actual) IS NOT NULL
