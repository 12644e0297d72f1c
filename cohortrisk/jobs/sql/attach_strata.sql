SELECT * EXCLUDE n_reports
FROM banded_cohort
LEFT JOIN stratum_stats USING (age_group, polypharmacy_risk)
LEFT JOIN adjusted_stratum_stats USING (age_group, polypharmacy_risk)
