WITH converted AS (
    SELECT age_group,
           CASE age_cod WHEN 'YR' THEN age WHEN 'DEC' THEN age * 10 WHEN 'MON' THEN age / 12
                        WHEN 'WK' THEN age / 52 WHEN 'DY' THEN age / 365 WHEN 'HR' THEN age / 8760
           END AS years
    FROM ranked_versions
)
SELECT age_group,
       CASE WHEN years IS NULL THEN 'Unknown'
            WHEN years < 18 THEN 'Child'
            WHEN years < 45 THEN 'Young Adult'
            WHEN years < 65 THEN 'Middle Aged'
            ELSE 'Elderly' END AS corrected_group,
       count(*) AS n_rows
FROM converted
GROUP BY ALL
