SELECT utc_timestamp, sum(COLUMNS('_actual')) FILTER (country = 'XA')
FROM ${readings_with_sun}
GROUP BY utc_timestamp
