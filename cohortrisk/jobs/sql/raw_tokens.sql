SELECT quarter_id, caseid, trim(unnest(string_split(named.drugname, ',')), ' ') AS token
FROM drug_values JOIN normalize_drug_names AS named USING (row_id)
