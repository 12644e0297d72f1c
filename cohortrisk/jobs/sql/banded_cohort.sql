SELECT participant_id, age_group, polypharmacy_risk, health_score
FROM build_cohort JOIN prescription_answers USING (participant_id)
WHERE is_first
