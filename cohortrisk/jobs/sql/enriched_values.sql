SELECT participant_id, age_group, polypharmacy_risk, variable_name, x::DOUBLE AS x
FROM enrich_cohort
UNPIVOT INCLUDE NULLS (x FOR variable_name IN (
    health_score, ade_likelihood, avg_drug_risk, confidence, health_score_normalized,
    ade_likelihood_normalized, avg_drug_risk_normalized, weighted_ade_likelihood,
    weighted_avg_drug_risk, composite_risk))
