SELECT participant_id,
       [confidence, health_score_normalized, ade_likelihood_normalized, avg_drug_risk_normalized,
        weighted_ade_likelihood, weighted_avg_drug_risk] AS features,
       synthetic_risk,
       (dense_rank() OVER (ORDER BY synthetic_risk) - 1)::INTEGER AS label_index
FROM enrich_cohort
WHERE list_count(features) = 6
