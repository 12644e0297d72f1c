-- Fold 0 stands for the whole cohort.
WITH guesses AS (
    SELECT 0 AS fold, actual_risk, predicted_risk FROM baseline_predictions
    UNION ALL
    SELECT fold, actual_risk, predicted_risk
    FROM baseline_predictions JOIN ordered_stratified_folds USING (participant_id)
), counted AS (
    SELECT fold, risk_class,
           count(*) FILTER (actual_risk = risk_class) AS support,
           count(*) FILTER (predicted_risk = risk_class) AS n_predicted,
           count(*) FILTER (actual_risk = predicted_risk) AS n_correct
    FROM (SELECT *, unnest(list_distinct([actual_risk, predicted_risk])) AS risk_class FROM guesses)
    GROUP BY fold, risk_class
)
SELECT *,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(n_correct / nullif(support, 0), 0) AS recall_score,
       2 * n_correct / (support + n_predicted) AS f1_score,
       sum(n_correct) OVER (PARTITION BY fold) / sum(support) OVER (PARTITION BY fold) AS accuracy
FROM counted
