WITH people AS (
    SELECT participant_id, ethnicity_detailed, wtint2yr AS weight
    FROM survey_people JOIN survey_demo USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY row_id) = 1
), leads AS (
    SELECT *,
           CASE ever_asthma WHEN 1 THEN current_asthma WHEN 2 THEN 2 END AS asthma,
           CASE WHEN liver_condition = 1 OR any_liver_condition = 1 THEN 1
                WHEN liver_condition = 2 OR any_liver_condition = 2 THEN 2 END AS liver
    FROM condition_answers
), implied AS (
    SELECT * EXCLUDE (health_score, yes_score, asthma, liver) REPLACE (
        asthma AS current_asthma,
        if(asthma = 1, asthma_attack_past_year, asthma) AS asthma_attack_past_year,
        if(asthma = 1, asthma_emergency_past_year, asthma) AS asthma_emergency_past_year,
        if(liver = 1, fatty_liver, liver) AS fatty_liver,
        if(liver = 1, liver_cirrhosis, liver) AS liver_cirrhosis)
    FROM leads
), answers AS (
    UNPIVOT implied
    ON COLUMNS(* EXCLUDE participant_id) INTO NAME condition VALUE answer
), places AS (
    SELECT seqn AS participant_id, sdmvstra AS stratum, sdmvpsu AS psu
    FROM survey_design
    QUALIFY row_number() OVER (PARTITION BY seqn ORDER BY row_id) = 1
        AND sdmvstra IS NOT NULL AND sdmvpsu IS NOT NULL
), answered AS (
    SELECT *, (answer = 1)::INTEGER AS yes
    FROM people JOIN answers USING (participant_id) LEFT JOIN places USING (participant_id)
    WHERE answer IN (1, 2) AND ethnicity_detailed IS NOT NULL AND weight > 0 AND NOT isnan(weight)
), counted AS (
    SELECT ethnicity_detailed, condition, count(*) AS n_answered, avg(yes) AS sample_share,
           sum(weight * yes) / sum(weight) AS p, sum(weight) AS total,
           sum(weight) ** 2 / sum(weight ** 2) AS kish_size
    FROM answered GROUP BY ethnicity_detailed, condition
), residuals AS (
    SELECT ethnicity_detailed, condition, stratum, coalesce(psu, participant_id) AS psu,
           weight * (yes - p) / total AS residual
    FROM answered JOIN counted USING (ethnicity_detailed, condition)
    UNION ALL
    SELECT ethnicity_detailed, condition, stratum, psu, 0
    FROM counted, (SELECT DISTINCT stratum, psu FROM places)
), deviations AS (
    SELECT ethnicity_detailed, condition, stratum, sum(residual) AS own,
           count(*) OVER same_stratum AS n_psu, avg(sum(residual)) OVER same_stratum AS usual
    FROM residuals GROUP BY ethnicity_detailed, condition, stratum, psu
    WINDOW same_stratum AS (PARTITION BY ethnicity_detailed, condition, stratum)
), variances AS (
    SELECT ethnicity_detailed, condition,
           sum(if(stratum IS NULL OR n_psu = 1, own ** 2,
                  (own - usual) ** 2 * n_psu / (n_psu - 1))) AS v
    FROM deviations GROUP BY ethnicity_detailed, condition
), sized AS (
    SELECT *, least(kish_size, nullif(p * (1 - p), 0) / nullif(v, 0)) AS n,
           1.959964::DOUBLE AS z, z * sqrt(n * p * (1 - p) + z * z / 4) AS reach
    FROM counted JOIN variances USING (ethnicity_detailed, condition)
)
SELECT ethnicity_detailed, condition, n_answered, sample_share, p AS prevalence,
       n AS effective_size,
       (n * p + z * z / 2 - reach) / (n + z * z) AS prevalence_low,
       (n * p + z * z / 2 + reach) / (n + z * z) AS prevalence_high,
       sqrt(v) AS standard_error
FROM sized
