WITH measures AS (
    SELECT row_id, 'age' AS variable_name, age_cod AS unit_code, age AS measured FROM typed_versions
    UNION ALL
    SELECT row_id, 'wt', wt_cod, wt FROM typed_versions
), quartiles AS (
    SELECT variable_name, unit_code,
           quantile_cont(measured, 0.25) AS q1, quantile_cont(measured, 0.75) AS q3
    FROM measures
    GROUP BY ALL
)
SELECT row_id, variable_name, unit_code, measured,
       CASE WHEN measured < q1 THEN 'low' ELSE 'high' END AS side, q1, q3
FROM measures JOIN quartiles USING (variable_name, unit_code)
WHERE measured < q1 - 1.5 * (q3 - q1) - 1e-9 OR measured > q3 + 1.5 * (q3 - q1) + 1e-9
