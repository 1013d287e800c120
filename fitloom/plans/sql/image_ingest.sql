SELECT image_id, dataset, split,
       CASE WHEN pixels IS NULL THEN 'no_pixels' WHEN len(pixels) <> height * width * channels THEN 'wrong_size'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN [channels, height, width] END AS shape,
       CASE WHEN status = 'ok' THEN
           [value / 255 FOR value IN flatten([pixels[c + 1:len(pixels):channels] FOR c IN range(channels)])]
       END AS tensor,
       CASE WHEN label BETWEEN 0 AND 9 THEN [(c = label)::INT FOR c IN range(10)] END AS label_vector
FROM images
