SELECT participant_id, synthetic_risk AS actual_risk, polypharmacy_risk || ' Risk' AS predicted_risk
FROM enrich_cohort
