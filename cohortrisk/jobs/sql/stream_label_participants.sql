SELECT answer_id AS row_id, participant_id, polypharmacy_risk, composite_risk, synthetic_risk
FROM labelled_cohorts
WHERE answer_id IS NOT NULL
