-- Several cohorts, each scaled by its own members: the study's, the same with "yes" answers
-- scored, and one per ethnicity. Rows with an answer_id are scored but are not members.
WITH cohorts AS (
    SELECT 'study' AS cohort, * FROM banded_cohort
    UNION ALL BY NAME
    SELECT 'study' AS cohort, row_id AS answer_id, participant_id, age_group, polypharmacy_risk,
           health_score
    FROM build_cohort JOIN prescription_answers USING (participant_id)
    UNION ALL BY NAME
    SELECT 'yes' AS cohort, participant_id, age_group, polypharmacy_risk,
           coalesce(yes_score, 0) AS health_score
    FROM banded_cohort LEFT JOIN condition_answers USING (participant_id)
    UNION ALL BY NAME
    SELECT ethnicity_detailed AS cohort, participant_id, age_group, polypharmacy_risk, health_score
    FROM survey_participants
), ranges AS (
    SELECT *,
           [health_score, ade_likelihood_adjusted, avg_drug_risk_adjusted] AS raw,
           [min(health_score) FILTER (answer_id IS NULL) OVER own,
            min(ade_likelihood_adjusted) FILTER (answer_id IS NULL) OVER own,
            min(avg_drug_risk_adjusted) FILTER (answer_id IS NULL) OVER own] AS low,
           [max(health_score) FILTER (answer_id IS NULL) OVER own,
            max(ade_likelihood_adjusted) FILTER (answer_id IS NULL) OVER own,
            max(avg_drug_risk_adjusted) FILTER (answer_id IS NULL) OVER own] AS high,
           ln(1 + confidence) / ln(1 + max(confidence) FILTER (answer_id IS NULL) OVER own) AS trust
    FROM cohorts
    LEFT JOIN stratum_stats USING (age_group, polypharmacy_risk)
    LEFT JOIN adjusted_stratum_stats USING (age_group, polypharmacy_risk)
    WINDOW own AS (PARTITION BY cohort)
), rescaled AS (
    SELECT *, [(x - low[i]) / coalesce(nullif(high[i] - low[i], 0), 1) FOR x, i IN raw] AS scaled
    FROM ranges
)
SELECT cohort, answer_id, participant_id, age_group, polypharmacy_risk, health_score,
       ade_likelihood, avg_drug_risk, confidence,
       scaled[1] AS health_score_normalized,
       scaled[2] AS ade_likelihood_normalized,
       scaled[3] AS avg_drug_risk_normalized,
       scaled[2] * trust AS weighted_ade_likelihood,
       scaled[3] * trust AS weighted_avg_drug_risk,
       0.3 * health_score_normalized + 0.4 * weighted_ade_likelihood + 0.3 * weighted_avg_drug_risk
           AS composite_risk,
       CASE WHEN composite_risk < 0.33 THEN 'Low Risk'
            WHEN composite_risk < 0.66 THEN 'Moderate Risk'
            ELSE 'High Risk' END AS synthetic_risk
FROM rescaled
