SELECT primaryid, drugname, role_cod, route, dose_vbm,
       length(drugname) - length(replace(drugname, ',', '')) + 1 AS num_drugs,
       CASE WHEN num_drugs <= 4 THEN 'Low' WHEN num_drugs <= 8 THEN 'Moderate' ELSE 'High' END
           AS polypharmacy_risk
FROM detail_lists
WHERE drugname IS NOT NULL
