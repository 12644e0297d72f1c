SELECT drugname, max(drug_risk_score) AS drug_risk_score, count(*) AS n_reports
FROM scored_reports
GROUP BY drugname
HAVING max(drug_risk_score) > 0.2
