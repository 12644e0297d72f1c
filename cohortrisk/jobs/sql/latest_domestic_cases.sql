SELECT row_id, primaryid, caseid, caseversion, quarter_id, i_f_code, event_dt, rept_dt, rept_cod,
       age_group, sex, occp_cod, reporter_country, occr_country
FROM ranked_versions
WHERE place = 1 AND domestic
