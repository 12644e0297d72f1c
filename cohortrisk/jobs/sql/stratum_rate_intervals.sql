WITH counted AS (
    SELECT age_group, polypharmacy_risk, count(*) AS n, count(*) FILTER (has_event) AS k,
           1.959964::DOUBLE AS z, z * sqrt(k * (n - k) / n + z * z / 4) AS reach
    FROM merged_reports
    GROUP BY age_group, polypharmacy_risk
), bounded AS (
    SELECT age_group, polypharmacy_risk, n AS n_reports, k AS n_events, k / n AS ade_likelihood,
           CASE WHEN k = 0 THEN 0 ELSE (k + z * z / 2 - reach) / (n + z * z) END AS rate_low,
           CASE WHEN k = n THEN 1 ELSE (k + z * z / 2 + reach) / (n + z * z) END AS rate_high,
           sum(k) OVER () / sum(n) OVER () AS overall_rate
    FROM counted
)
SELECT *, overall_rate < rate_low OR overall_rate > rate_high AS stands_out FROM bounded
