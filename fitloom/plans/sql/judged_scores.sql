-- The usable scores of labelled pictures.
SELECT s.*, label FROM ${usable_scores} s JOIN images USING (image_id) WHERE label IS NOT NULL
