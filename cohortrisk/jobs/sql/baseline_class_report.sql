WITH classes AS (
    SELECT * EXCLUDE fold FROM baseline_class_scores WHERE fold = 0
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       avg(precision_score), avg(recall_score), avg(f1_score), accuracy
FROM classes
GROUP BY accuracy
UNION ALL
SELECT 'weighted avg', sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), accuracy
FROM classes
GROUP BY accuracy
