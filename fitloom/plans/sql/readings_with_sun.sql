-- The raw readings with NaN as null, the time as a plain UTC timestamp, and the sun's altitude.
WITH orbit AS (
    SELECT area_id, country, latitude, cet_cest_timestamp, make_timestamp(epoch_us(utc_timestamp)) AS utc_timestamp,
           if(isnan(COLUMNS('_actual')), NULL, COLUMNS('_actual')),
           epoch(utc_timestamp) / 86400 - 10957.5 AS d,
           357.5291 + 0.98560028 * d AS m,
           radians(m + 1.9148 * sin(radians(m)) + 0.02 * sin(radians(2 * m)) + 0.0003 * sin(radians(3 * m))
                   + 282.9372) AS l,
           asin(sin(radians(23.4397)) * sin(l)) AS declination,
           radians(280.16 + 360.9856235 * d + longitude) - atan2(sin(l) * cos(radians(23.4397)), cos(l)) AS h
    FROM power_readings
)
SELECT * EXCLUDE (d, m, l, declination, h),
       degrees(asin(sin(radians(latitude)) * sin(declination)
                    + cos(radians(latitude)) * cos(declination) * cos(h))) AS sun_altitude
FROM orbit
