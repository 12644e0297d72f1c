WITH cells AS (
    SELECT 'survey_demo' AS table_name, *
    FROM survey_demo
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, seqn))))
    UNION ALL
    SELECT 'survey_conditions', *
    FROM survey_conditions
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, seqn))))
    UNION ALL
    SELECT 'survey_rx', *
    FROM survey_rx UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, seqn))))
)
SELECT table_name, row_id, column_name, CASE WHEN NOT isnan(x) THEN x END AS x FROM cells
