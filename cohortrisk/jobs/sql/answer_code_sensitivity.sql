SELECT study.synthetic_risk, corrected.synthetic_risk AS corrected_risk, count(*) AS n_participants,
       count(*) / sum(count(*)) OVER (PARTITION BY study.synthetic_risk) AS share
FROM enrich_cohort AS study JOIN labelled_cohorts AS corrected USING (participant_id)
WHERE cohort = 'yes'
GROUP BY study.synthetic_risk, corrected.synthetic_risk
