SELECT age_group, polypharmacy_risk, variable_name AS column_name, count(*) AS n_participants,
       count(*) - count(x) AS n_missing,
       max(count(*) - count(x)) OVER (PARTITION BY variable_name) > 0 AS blocks_training
FROM enriched_values
GROUP BY age_group, polypharmacy_risk, variable_name
