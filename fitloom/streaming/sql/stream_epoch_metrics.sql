SELECT run_id, epoch, phase, count(*) AS n_steps, sum(batch_rows)::BIGINT AS n_rows,
       sum(loss * batch_rows) / sum(batch_rows) FILTER (loss IS NOT NULL) AS mean_loss,
       sum(correct) / sum(batch_rows) FILTER (correct IS NOT NULL) AS accuracy,
       make_timestamp(epoch_us(max(logged_at))) AS last_logged_at
FROM (SELECT DISTINCT * FROM training_log)
GROUP BY ALL
