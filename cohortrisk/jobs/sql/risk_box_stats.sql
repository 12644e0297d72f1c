WITH fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM enriched_values JOIN enriched_summary USING (variable_name)
    WHERE variable_name IN ('composite_risk', 'avg_drug_risk') AND x IS NOT NULL
)
SELECT variable_name, n_values, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM fenced
GROUP BY variable_name, n_values, q1, median, q3
