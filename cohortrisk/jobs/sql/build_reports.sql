SELECT * EXCLUDE (row_id, has_event), (drug_risk_score > 0.010592)::BIGINT AS high_risk_drug
FROM scored_reports
