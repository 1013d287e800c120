WITH RECURSIVE epochs AS MATERIALIZED (
    SELECT search_id, run_id, epoch, sum(loss * batch_rows) / sum(batch_rows) AS mean_loss,
           row_number() OVER (PARTITION BY search_id, run_id ORDER BY epoch) - 1 AS seen
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE phase = 'val' AND loss IS NOT NULL
    GROUP BY search_id, run_id, epoch
), walk (search_id, run_id, seen, stale, at_epoch, best_epoch, best_val_loss) AS (
    SELECT DISTINCT search_id, run_id, 0::BIGINT, 0, NULL::INT, NULL::INT, NULL::DOUBLE FROM training_log
    UNION ALL
    SELECT search_id, run_id, seen + 1, if(improves, 0, stale + 1), epoch,
           if(improves, epoch, best_epoch), if(improves, mean_loss, best_val_loss)
    FROM (
        SELECT *, NOT isnan(mean_loss) AND coalesce(mean_loss < best_val_loss - 1e-9, true) AS improves
        FROM walk JOIN epochs USING (search_id, run_id, seen)
        WHERE stale < 10
    )
)
SELECT search_id, run_id, if(stale = 10, at_epoch, NULL) AS stop_epoch, best_epoch, best_val_loss,
       best_val_loss IS NOT NULL
           AND row_number() OVER (PARTITION BY search_id ORDER BY round(best_val_loss, 9), run_id) = 1 AS is_best
FROM (SELECT * FROM walk QUALIFY seen = max(seen) OVER (PARTITION BY search_id, run_id))
