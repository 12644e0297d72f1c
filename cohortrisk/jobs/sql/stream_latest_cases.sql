SELECT row_id, caseid, primaryid, caseversion, age_group, n_versions
FROM ranked_versions
WHERE place = 1 AND domestic
