SELECT x_name AS variable_name,
       max(correlation) FILTER (y_name = 'health_score') AS health_score,
       max(correlation) FILTER (y_name = 'ade_likelihood') AS ade_likelihood,
       max(correlation) FILTER (y_name = 'avg_drug_risk') AS avg_drug_risk,
       max(correlation) FILTER (y_name = 'confidence') AS confidence,
       max(correlation) FILTER (y_name = 'composite_risk') AS composite_risk
FROM cohort_correlations
WHERE x_name IN ('health_score', 'ade_likelihood', 'avg_drug_risk', 'confidence', 'composite_risk')
GROUP BY x_name
