SELECT token,
       count(DISTINCT primaryid) AS n_reports,
       count(DISTINCT primaryid) FILTER (has_event) AS n_events,
       n_events / n_reports AS ade_likelihood,
       risk_score
FROM report_tokens JOIN drug_mention_shares USING (token)
WHERE token != ''
GROUP BY token, risk_score
