WITH counted AS (
    SELECT polypharmacy_risk, count(*) AS n_all, count(DISTINCT nullif(token, '')) AS n_named
    FROM report_tokens
    GROUP BY primaryid, polypharmacy_risk
)
SELECT polypharmacy_risk,
       CASE WHEN n_named <= 4 THEN 'Low' WHEN n_named <= 8 THEN 'Moderate' ELSE 'High' END
           AS corrected_risk,
       count(*) AS n_reports, sum(n_all)::BIGINT AS n_tokens,
       sum(n_named)::BIGINT AS n_distinct_drugs
FROM counted
GROUP BY ALL
