WITH scores AS ${judged_scores}, classes AS (
    SELECT model, class::VARCHAR AS scope, count(*) FILTER (label = class) AS support,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM scores JOIN (SELECT DISTINCT model, unnest([label, predicted]) AS class FROM scores) USING (model)
    GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', sum(support)::BIGINT, avg(COLUMNS('_score')) FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', sum(support)::BIGINT, sum(COLUMNS('_score') * support) / sum(support)
FROM classes GROUP BY model
