WITH points AS (
    SELECT *, std * pow(n_values, -0.2) AS h, unnest(range(200))::INTEGER AS point_no
    FROM enriched_summary
    WHERE minimum < maximum
      AND variable_name IN ('composite_risk', 'health_score', 'ade_likelihood', 'avg_drug_risk')
), placed AS (
    SELECT variable_name, point_no, h, minimum + point_no * (maximum - minimum) / 199 AS spot
    FROM points
), estimated AS (
    SELECT variable_name, point_no, spot,
           avg(exp(-pow((spot - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM placed JOIN enriched_values USING (variable_name)
    GROUP BY variable_name, point_no, spot, h
)
SELECT variable_name, point_no, spot AS x,
       CASE WHEN estimate < 1e-12 THEN 0 ELSE estimate END AS density
FROM estimated
