WITH cells AS (
    SELECT image_id, height, width, channels, unnest(range(len(pixels))) AS i, unnest(pixels)::INT AS value
    FROM images WHERE len(pixels) = height * width * channels
), squares AS (
    SELECT image_id, pool_size, height // pool_size AS out_height, width // pool_size AS out_width,
           i // channels // width // pool_size AS y, i // channels % width // pool_size AS x, i % channels AS c,
           max(value) AS highest, avg(value) AS mean
    FROM cells, (VALUES (2), (3)) AS sizes (pool_size)
    WHERE y < out_height AND x < out_width
    GROUP BY ALL
)
SELECT image_id, pool_size, out_height, out_width,
       list(highest ORDER BY y, x, c) AS max_pooled, list(mean ORDER BY y, x, c) AS avg_pooled
FROM squares
GROUP BY ALL
