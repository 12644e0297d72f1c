SELECT people.participant_id, ethnicity_detailed, age_group,
       coalesce(COLUMNS(health.* EXCLUDE (participant_id, health_score)), 0) AS '\0',
       num_presc_taken, coalesce(health_score, 0) AS health_score
FROM survey_people AS people
JOIN prescription_answers USING (participant_id)
LEFT JOIN health_scores AS health USING (participant_id)
WHERE is_first AND ethnicity_detailed = 'Non-Hispanic Asian'
QUALIFY row_number() OVER (PARTITION BY people.participant_id ORDER BY people.row_id) = 1
