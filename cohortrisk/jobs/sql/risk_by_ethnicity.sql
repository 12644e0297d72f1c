SELECT cohort AS ethnicity_detailed, synthetic_risk, count(*) AS n_participants,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share,
       count(*) - count(composite_risk) AS n_unscored, avg(composite_risk) AS mean_risk
FROM labelled_cohorts
WHERE cohort NOT IN ('study', 'yes')
GROUP BY cohort, synthetic_risk
