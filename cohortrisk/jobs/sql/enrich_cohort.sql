SELECT * EXCLUDE (cohort, answer_id)
FROM labelled_cohorts
WHERE cohort = 'study' AND answer_id IS NULL
