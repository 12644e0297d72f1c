WITH named AS (
    SELECT seqn AS participant_id,
           mcq010 AS ever_asthma, mcq035 AS current_asthma, mcq040 AS asthma_attack_past_year,
           mcq050 AS asthma_emergency_past_year, mcq160a AS arthritis,
           mcq160b AS congestive_heart_failure, mcq160c AS coronary_heart_disease,
           mcq160d AS angina, mcq160e AS heart_attack, mcq160f AS stroke, mcq160p AS copd_emphysema,
           mcq160l AS liver_condition, mcq500 AS any_liver_condition, mcq510a AS fatty_liver,
           mcq510c AS liver_cirrhosis, mcq220 AS cancer_malignancy
    FROM survey_conditions
    QUALIFY row_number() OVER (PARTITION BY seqn ORDER BY row_id) = 1
), weighted AS (
    SELECT participant_id,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE participant_id))
                THEN COLUMNS(* EXCLUDE participant_id) ELSE 0 END AS '\0',
           list_value(*COLUMNS(* EXCLUDE participant_id)) AS answers,
           [1, 1, 1, 1, 1, 2, 2, 2, 3, 3, 2, 1, 2, 2, 3, 3] AS weights
    FROM named
)
SELECT * EXCLUDE (answers, weights),
       list_sum([if(a = 2, weights[i], 0) FOR a, i IN answers])::BIGINT AS health_score,
       list_sum([if(a = 1, weights[i], 0) FOR a, i IN answers])::BIGINT AS yes_score
FROM weighted
