SELECT age_group, polypharmacy_risk, avg(has_event::INTEGER) AS ade_likelihood,
       avg(drug_risk_score::DECIMAL(38, 24)) AS avg_drug_risk, count(*) AS confidence
FROM scored_reports
GROUP BY ALL
