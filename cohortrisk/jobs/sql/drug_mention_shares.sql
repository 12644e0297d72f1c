SELECT token, count(*) AS n_mentions, count(*) / sum(count(*)) OVER () AS risk_score
FROM report_tokens
GROUP BY token
