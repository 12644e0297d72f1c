WITH bands AS (
    SELECT unnest(['age_group', 'polypharmacy_risk']) AS variable_name,
           unnest([age_group, polypharmacy_risk]) AS category
    FROM banded_cohort
)
SELECT variable_name, category, count(*) AS n_participants,
       count(*) / sum(count(*)) OVER (PARTITION BY variable_name) AS share,
       (row_number() OVER (PARTITION BY variable_name ORDER BY count(*) DESC, category))::INTEGER
           AS share_rank
FROM bands
GROUP BY variable_name, category
