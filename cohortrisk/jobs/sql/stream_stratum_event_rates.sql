SELECT age_group, polypharmacy_risk, count(*) AS confidence,
       count(*) FILTER (has_event) AS n_events, n_events / confidence AS ade_likelihood
FROM merged_reports
GROUP BY age_group, polypharmacy_risk
