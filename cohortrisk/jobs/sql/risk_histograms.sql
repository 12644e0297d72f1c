WITH sized AS (
    SELECT variable_name, minimum, maximum - minimum AS r,
           greatest(ceil(log2(n_values) + 1),
                    ceil(r * cbrt(n_values) / nullif(2 * (q3 - q1), 0))) AS k
    FROM enriched_summary
    WHERE variable_name IN
        ('composite_risk', 'health_score', 'ade_likelihood', 'avg_drug_risk', 'confidence')
), binned AS (
    SELECT *, CASE WHEN r = 0 THEN 0 ELSE least(floor((x - minimum) * k / r), k - 1) END AS bin_no
    FROM enriched_values JOIN sized USING (variable_name)
    WHERE x IS NOT NULL
)
SELECT variable_name, bin_no::BIGINT AS bin_no,
       minimum + CASE WHEN r = 0 THEN -0.5 ELSE bin_no * r / k END AS bin_low,
       minimum + CASE WHEN r = 0 THEN 0.5 ELSE (bin_no + 1) * r / k END AS bin_high,
       count(*) AS n_values
FROM binned
GROUP BY ALL
