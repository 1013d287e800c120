SELECT area_id, country, utc_timestamp,
       [name FOR name IN [
           CASE WHEN load_actual IS NULL THEN 'load_actual' END,
           CASE WHEN solar_generation_actual IS NULL THEN 'solar_generation_actual' END,
           CASE WHEN wind_generation_actual IS NULL THEN 'wind_generation_actual' END,
           CASE WHEN wind_onshore_generation_actual IS NULL THEN 'wind_onshore_generation_actual' END,
           CASE WHEN wind_offshore_generation_actual IS NULL THEN 'wind_offshore_generation_actual' END
       ] IF name IS NOT NULL] AS missing_measures,
       len(missing_measures) = 5 AS is_empty
FROM ${readings_with_sun}
WHERE len(missing_measures) > 0
