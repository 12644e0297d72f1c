WITH tried AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS threshold_no,
           unnest([0.005, 0.010592, 0.02, 0.2, 1]::DOUBLE[]) AS threshold
    FROM scored_reports
)
SELECT threshold_no, threshold, age_group, polypharmacy_risk,
       count(*) FILTER (drug_risk_score <= threshold) AS n_reports,
       avg(has_event::INTEGER) FILTER (drug_risk_score <= threshold) AS ade_likelihood,
       avg(drug_risk_score) FILTER (drug_risk_score <= threshold) AS avg_drug_risk
FROM tried
GROUP BY threshold_no, threshold, age_group, polypharmacy_risk
