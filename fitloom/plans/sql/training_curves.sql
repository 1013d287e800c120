SELECT run_id, epoch, phase, step, avg(loss) OVER (w ORDER BY step) AS running_loss,
       sum(loss * batch_rows) OVER w / sum(batch_rows) FILTER (loss IS NOT NULL) OVER w AS epoch_loss,
       sum(correct) OVER w / sum(batch_rows) FILTER (correct IS NOT NULL) OVER w AS epoch_accuracy
FROM (SELECT DISTINCT * FROM training_log)
WINDOW w AS (PARTITION BY run_id, epoch, phase)
