SELECT primaryid, age_group, polypharmacy_risk, has_event,
       trim(unnest(string_split(drugname, ',')), ' ') AS token
FROM merged_reports
