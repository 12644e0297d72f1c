SELECT participant_id, ethnicity_detailed, age_group, num_presc_taken, polypharmacy_risk,
       coalesce(health_score, 0) AS health_score
FROM survey_people AS people
JOIN prescription_answers USING (participant_id)
LEFT JOIN health_scores USING (participant_id)
WHERE is_first
QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY people.row_id) = 1
