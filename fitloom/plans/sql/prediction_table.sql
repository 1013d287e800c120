SELECT image_id, model, label AS actual, predicted, list_max(probabilities) AS confidence,
       label = predicted AS is_correct
FROM (SELECT image_id FROM images WHERE split = 'test' UNION SELECT image_id FROM model_scores)
CROSS JOIN (SELECT DISTINCT model FROM model_scores)
LEFT JOIN images USING (image_id)
LEFT JOIN ${usable_scores} USING (image_id, model)
