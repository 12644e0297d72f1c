WITH counted AS (
    SELECT age_group, polypharmacy_risk, token, count(*) AS n_mentions,
           count(*) / sum(count(*)) OVER (PARTITION BY age_group, polypharmacy_risk) AS share
    FROM report_tokens
    GROUP BY age_group, polypharmacy_risk, token
)
SELECT age_group, polypharmacy_risk,
       (row_number() OVER ranking)::INTEGER AS token_rank, token, n_mentions, share
FROM counted
WHERE token != ''
WINDOW ranking AS (PARTITION BY age_group, polypharmacy_risk ORDER BY n_mentions DESC, token)
QUALIFY token_rank <= 5
