WITH classes AS (
    SELECT list_distinct(list(actual_risk) || list(predicted_risk)) AS names
    FROM baseline_predictions
), cells AS (
    SELECT actual_risk, unnest(names) AS predicted_risk
    FROM (SELECT unnest(names) AS actual_risk, names FROM classes)
)
SELECT actual_risk, predicted_risk, count(participant_id) AS n_participants
FROM cells LEFT JOIN baseline_predictions USING (actual_risk, predicted_risk)
GROUP BY ALL
