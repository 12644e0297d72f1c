SELECT age_group, polypharmacy_risk, count(*) AS n_reports,
       avg(has_event::INTEGER) AS ade_likelihood_adjusted,
       avg(drug_risk_score::DECIMAL(38, 24)) AS avg_drug_risk_adjusted
FROM scored_reports ANTI JOIN flagged_drug_lists USING (drugname)
GROUP BY ALL
