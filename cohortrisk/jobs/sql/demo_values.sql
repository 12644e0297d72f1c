SELECT row_id,
       CASE WHEN NOT list_contains((SELECT markers FROM missing_markers), COLUMNS(* EXCLUDE row_id))
            THEN COLUMNS(* EXCLUDE row_id) END AS '\0'
FROM report_demo
