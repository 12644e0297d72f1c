WITH cases AS (
    SELECT *,
           floor(CASE coalesce(age_cod, 'YR')
                 WHEN 'YR' THEN age WHEN 'DEC' THEN age * 10 WHEN 'MON' THEN age / 12
                 WHEN 'WK' THEN age / 52 WHEN 'DY' THEN age / 365 WHEN 'HR' THEN age / 8760 END)
               AS years
    FROM ranked_versions
    WHERE place = 1 AND caseid IN (SELECT caseid FROM merged_reports)
), numbered AS (
    SELECT *, 'sender_number' AS matched_on, mfr_sndr AS issuer, mfr_num AS case_number
    FROM cases
    WHERE mfr_sndr IS NOT NULL
    UNION ALL
    SELECT *, 'authority_number', NULL, auth_num FROM cases
)
SELECT caseid, matched_on, case_number,
       arg_min(caseid, row_id) OVER same_case AS first_caseid,
       count(*) OVER same_case AS n_cases
FROM numbered
WHERE trim(case_number, ' ') != '' AND years IS NOT NULL
WINDOW same_case AS (
    PARTITION BY matched_on, issuer, case_number, coalesce(sex, 'UNK'), years, event_dt
)
QUALIFY caseid != first_caseid
