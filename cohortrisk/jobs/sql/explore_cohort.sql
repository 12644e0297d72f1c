SELECT variable_name AS column_name, summary.* EXCLUDE variable_name,
       correlation AS risk_correlation
FROM enriched_summary AS summary
JOIN cohort_correlations ON x_name = variable_name AND y_name = 'composite_risk'
