SELECT age_group, polypharmacy_risk, count(*) AS n_participants,
       avg(composite_risk) AS mean_composite_risk, avg(ade_likelihood) AS mean_ade_likelihood,
       avg(confidence) AS mean_confidence
FROM enrich_cohort
GROUP BY ALL
