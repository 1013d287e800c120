WITH hours AS (
    SELECT season, measure, unnest(range(24))::INT AS utc_hour, unnest(series) AS value
    FROM ${power_daily_sequences} UNPIVOT (series FOR measure IN (load_mw, solar_mw, wind_pca))
)
SELECT measure, utc_hour,
       avg(value) FILTER (season = 'winter') AS winter, avg(value) FILTER (season = 'spring') AS spring,
       avg(value) FILTER (season = 'summer') AS summer, avg(value) FILTER (season = 'fall') AS fall
FROM hours
GROUP BY ALL
