WITH cells AS (
    SELECT participant_id, fold, unnest(range(1, 7)) AS feature, unnest(features) AS x
    FROM model_inputs JOIN ordered_stratified_folds USING (participant_id)
), figures AS (
    SELECT served AS fold, feature,
           CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS centre,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM (SELECT *, unnest(range(1, 6)) AS served FROM cells)
    WHERE served != fold
    GROUP BY served, feature
), scaled AS (
    SELECT participant_id, fold::INTEGER AS fold,
           list((x - centre) / deviation ORDER BY feature) AS z
    FROM cells LEFT JOIN figures USING (fold, feature)
    GROUP BY ALL
)
SELECT participant_id, fold, z[1] AS confidence, z[2] AS health_score_normalized,
       z[3] AS ade_likelihood_normalized, z[4] AS avg_drug_risk_normalized,
       z[5] AS weighted_ade_likelihood, z[6] AS weighted_avg_drug_risk
FROM scaled
