SELECT area_id, utc_timestamp,
       CASE WHEN regexp_full_match(cet_cest_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d[0-5]\d')
                 AND right(cet_cest_timestamp, 4) <= '1800'
            THEN make_timestamp(epoch_us(try_strptime(cet_cest_timestamp, '%Y-%m-%dT%H:%M:%S%z')))
       END AS parsed_timestamp,
       utc_timestamp::DATE AS utc_date, month(utc_timestamp)::INT AS utc_month, hour(utc_timestamp)::INT AS utc_hour,
       CASE WHEN utc_month BETWEEN 3 AND 5 THEN 'spring' WHEN utc_month BETWEEN 6 AND 8 THEN 'summer'
            WHEN utc_month BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END AS season,
       sun_altitude, sun_altitude < 0 AS is_night
FROM ${readings_with_sun}
