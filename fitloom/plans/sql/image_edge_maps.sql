WITH plane AS (
    SELECT image_id, i // 96 AS y, i // 3 % 32 AS x, sum(value * [0.2125, 0.7154, 0.0721][i % 3 + 1]) / 255 AS g
    FROM (
        SELECT image_id, unnest(range(3072)) AS i, unnest(pixels)::DOUBLE AS value
        FROM images WHERE dataset = 'photos32' AND len(pixels) = 3072
    )
    GROUP BY ALL
), edges AS (
    SELECT p.image_id, p.y, p.x, p.g, sum(dy * q.g) AS horizontal, sum(-dx * q.g) AS vertical
    FROM plane p CROSS JOIN range(-1, 2) AS down (dy) CROSS JOIN range(-1, 2) AS across (dx)
    JOIN plane q ON q.image_id = p.image_id
        AND q.y = least(greatest(p.y + dy, 0), 31) AND q.x = least(greatest(p.x + dx, 0), 31)
    GROUP BY ALL
)
SELECT image_id, list(g ORDER BY y, x) AS grey, list(horizontal ORDER BY y, x) AS horizontal_edges,
       list(vertical ORDER BY y, x) AS vertical_edges
FROM edges
GROUP BY image_id
