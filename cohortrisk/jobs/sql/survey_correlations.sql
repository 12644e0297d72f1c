SELECT a.column_name AS x_name, b.column_name AS y_name, count(a.x + b.x) AS n_pairs,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
             AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM survey_values AS a JOIN survey_values AS b USING (table_name, row_id)
WHERE table_name = 'survey_demo'
GROUP BY x_name, y_name
