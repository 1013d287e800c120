WITH outcomes AS (
    SELECT image_id, model, (label = predicted)::INT AS is_right, -ln(greatest(probabilities[label + 1], 1e-15)) AS loss
    FROM ${judged_scores}
)
SELECT a.model, b.model AS baseline, count(*) AS n_images, avg(a.is_right) AS accuracy,
       avg(b.is_right) AS baseline_accuracy, accuracy - baseline_accuracy AS gain,
       100 * gain / nullif(baseline_accuracy, 0) AS gain_pct,
       avg(a.loss) AS mean_loss, avg(b.loss) AS baseline_mean_loss
FROM outcomes a JOIN outcomes b ON a.image_id = b.image_id AND a.model <> b.model
GROUP BY a.model, b.model
