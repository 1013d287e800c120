SELECT creature_id,
       CASE WHEN a + b + c IS NOT NULL THEN [
           1, a, b, c, a * a, a * b, a * c, b * b, b * c, c * c, a * a * a, a * a * b, a * a * c,
           a * b * b, a * b * c, a * c * c, b * b * b, b * b * c, b * c * c, c * c * c
       ] END AS terms
FROM (SELECT creature_id, height_m AS a, weight_kg AS b, speed::DOUBLE AS c FROM creatures)
