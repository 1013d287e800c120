WITH series AS (
    SELECT area_id, utc_date, channel::INT AS channel, h, features[3 * h + channel + 1] AS value
    FROM ${season_dataset}, range(3) AS c (channel), range(24) AS t (h)
), rescaled AS (
    SELECT *, coalesce(2 * (value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0), 0) - 1 AS x
    FROM series
    WINDOW w AS (PARTITION BY area_id, utc_date, channel)
)
SELECT area_id, utc_date, channel,
       list(i.x * j.x - sqrt(1 - i.x * i.x) * sqrt(1 - j.x * j.x) ORDER BY i.h, j.h) AS angular_field
FROM rescaled i JOIN rescaled j USING (area_id, utc_date, channel)
GROUP BY ALL
