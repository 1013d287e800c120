SELECT creature_id,
       CASE WHEN type1 IS NOT NULL THEN dense_rank() OVER (ORDER BY type1) - 1 END::INT AS type1_code,
       CASE WHEN classification IS NOT NULL THEN dense_rank() OVER (ORDER BY classification) - 1 END::INT
           AS classification_code,
       type1 AS decoded_type1
FROM creatures
