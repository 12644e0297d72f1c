SELECT a.variable_name AS x_name, b.variable_name AS y_name, count(a.x + b.x) AS n_pairs,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
             AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM enriched_values AS a JOIN enriched_values AS b USING (participant_id)
GROUP BY x_name, y_name
