WITH binned AS (
    SELECT participant_id, variable_name,
           list_position(['composite_risk', 'ade_likelihood', 'avg_drug_risk', 'health_score'],
                         variable_name) AS place,
           CASE WHEN minimum = maximum THEN 0
                ELSE least(floor((x - minimum) * 20 / (maximum - minimum)), 19) END::INTEGER AS bin
    FROM enriched_values JOIN enriched_summary USING (variable_name)
    WHERE x IS NOT NULL
)
SELECT a.variable_name AS x_name, b.variable_name AS y_name, a.bin AS x_bin, b.bin AS y_bin,
       count(*) AS n_participants
FROM binned AS a JOIN binned AS b USING (participant_id)
WHERE a.place < b.place
GROUP BY ALL
