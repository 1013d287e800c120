WITH drawn AS (
    SELECT *, row_number() OVER (ORDER BY md5('0:' || area_id || ':' || utc_date))::INT AS sample_no
    FROM ${power_daily_sequences}
)
SELECT sample_no, unnest(range(24))::INT AS utc_hour, area_id, utc_date,
       unnest(load_mw) AS load_mw, unnest(solar_mw) AS solar_mw, unnest(wind_pca) AS wind_pca
FROM drawn
WHERE sample_no <= 5
