SELECT row_id, seqn AS participant_id,
       CASE ridreth3 WHEN 1 THEN 'Mexican-American' WHEN 2 THEN 'Other-Hispanic'
                     WHEN 3 THEN 'Non-Hispanic White' WHEN 4 THEN 'Non-Hispanic Black'
                     WHEN 6 THEN 'Non-Hispanic Asian' WHEN 7 THEN 'Other/Multi-Racial'
       END AS ethnicity_detailed,
       CASE WHEN ridageyr < 18 THEN 'Child'
            WHEN ridageyr BETWEEN 18 AND 44 THEN 'Young Adult'
            WHEN ridageyr BETWEEN 45 AND 64 THEN 'Middle Aged'
            ELSE 'Elderly' END AS age_group
FROM survey_demo
