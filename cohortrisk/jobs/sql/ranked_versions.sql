SELECT *,
       row_number() OVER (PARTITION BY caseid ORDER BY caseversion DESC NULLS LAST, row_id)
           AS place,
       count(*) OVER (PARTITION BY caseid) AS n_versions
FROM typed_versions
WHERE status = 'eligible'
