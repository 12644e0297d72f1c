SELECT participant_id, synthetic_risk,
       row_number() OVER (PARTITION BY synthetic_risk ORDER BY participant_id) - 1 AS class_index,
       (class_index * 5 // count(*) OVER (PARTITION BY synthetic_risk) + 1)::INTEGER AS fold
FROM model_inputs
