WITH scores AS (
    SELECT primaryid, max(risk_score) AS drug_risk_score
    FROM report_tokens JOIN drug_mention_shares USING (token)
    GROUP BY primaryid
)
SELECT * FROM merged_reports JOIN scores USING (primaryid)
