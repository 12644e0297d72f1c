WITH held AS (
    SELECT primaryid, token, count(*) OVER (PARTITION BY token) AS n_holding
    FROM report_tokens
    WHERE token != ''
    GROUP BY primaryid, token
), counted AS (
    SELECT token, pt, n_holding, count(DISTINCT primaryid) AS n_reports
    FROM held JOIN reac_values USING (primaryid)
    WHERE pt IS NOT NULL
    GROUP BY ALL
)
SELECT token,
       (row_number() OVER (PARTITION BY token ORDER BY n_reports DESC, pt))::INT AS reaction_rank,
       pt, n_reports, n_reports / n_holding AS share
FROM counted
QUALIFY reaction_rank <= 5
