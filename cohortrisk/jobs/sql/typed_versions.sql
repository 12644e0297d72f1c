WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(t AS DOUBLE))
                 THEN TRY_CAST(t AS DOUBLE) END FOR t IN [caseversion, age, wt]] AS numbers,
           [CASE WHEN length(t) IN (4, 6, 8) AND regexp_matches(t, '^[0-9]{4}')
                 THEN TRY_CAST(left(t, 4) AS INTEGER) END FOR t IN [event_dt, rept_dt]] AS years
    FROM demo_values
), typed AS (
    SELECT * EXCLUDE (numbers, years)
             REPLACE (numbers[1] AS caseversion, numbers[2] AS age, numbers[3] AS wt,
                      years[1] AS event_dt, years[2] AS rept_dt)
    FROM parsed
)
SELECT *,
       CASE WHEN age IS NULL THEN NULL
            WHEN age < 18 THEN 'Child'
            WHEN age BETWEEN 18 AND 44 THEN 'Young Adult'
            WHEN age BETWEEN 45 AND 64 THEN 'Middle Aged'
            ELSE 'Elderly' END AS age_group,
       CASE WHEN i_f_code IS DISTINCT FROM 'I' THEN 'not_initial'
            WHEN coalesce(occp_cod, '') NOT IN ('MD', 'PH', 'OT') THEN 'not_professional'
            WHEN event_dt IS NULL THEN 'no_event_year'
            WHEN rept_dt IS NULL THEN 'no_report_year'
            WHEN age IS NULL THEN 'no_age'
            ELSE 'eligible' END AS status,
       coalesce(reporter_country = 'US' AND occr_country = 'US', false) AS domestic
FROM typed
