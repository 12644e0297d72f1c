WITH quarterly AS (
    SELECT *
    FROM ranked_versions
    QUALIFY place = min(place) OVER (PARTITION BY caseid, quarter_id)
), improvements AS (
    SELECT *
    FROM quarterly
    QUALIFY place = min(place) OVER (PARTITION BY caseid ORDER BY quarter_id)
)
SELECT row_id, quarter_id, caseid, caseversion,
       CASE WHEN row_number() OVER history = 1 THEN 'insert' ELSE 'update' END AS change_kind,
       lag(row_id) OVER history AS previous_row_id,
       domestic
FROM improvements
WINDOW history AS (PARTITION BY caseid ORDER BY quarter_id)
