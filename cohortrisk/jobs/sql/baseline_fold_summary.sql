WITH folds AS (
    SELECT max(accuracy) AS accuracy, avg(f1_score) AS macro_f1,
           weighted_avg(f1_score, support) AS weighted_f1
    FROM baseline_class_scores
    WHERE fold > 0
    GROUP BY fold
)
SELECT metric, count(*)::INTEGER AS n_folds, avg(score) AS mean, stddev_pop(score) AS std,
       min(score) AS minimum, max(score) AS maximum
FROM folds UNPIVOT (score FOR metric IN (accuracy, macro_f1, weighted_f1))
GROUP BY metric
