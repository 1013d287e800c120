-- Each score with ten probabilities, once, with its top class.
SELECT DISTINCT image_id, model, probabilities, list_position(probabilities, list_max(probabilities)) - 1 AS predicted
FROM model_scores
WHERE len(probabilities) = 10
