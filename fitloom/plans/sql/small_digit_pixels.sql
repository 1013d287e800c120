-- One row per pixel of each whole, labelled 8 by 8 digit.
SELECT image_id, split, label, unnest(range(64)) AS slot, unnest(pixels)::DOUBLE AS value
FROM images
WHERE dataset = 'digits8' AND label IS NOT NULL AND len(pixels) = 64
