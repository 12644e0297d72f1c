WITH details AS (
    SELECT 'report_drug' AS table_name, row_id, quarter_id, primaryid,
           [caseid, drug_seq, role_cod, drugname, prod_ai, route, dose_vbm, dose_amt, dose_unit]
               AS content
    FROM drug_values
    UNION ALL
    SELECT 'report_reac', row_id, quarter_id, primaryid, [caseid, pt] FROM reac_values
    UNION ALL
    SELECT 'report_outc', row_id, quarter_id, primaryid, [caseid, outc_cod] FROM outc_values
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY table_name, primaryid, content ORDER BY row_id)
               AS sending
    FROM details
), known AS (
    SELECT primaryid, min(quarter_id) AS since FROM demo_values GROUP BY primaryid
)
SELECT table_name, quarter_id,
       count(*) AS n_rows,
       count(*) FILTER (primaryid IS NULL) AS n_keyless,
       count(*) FILTER (primaryid IS NOT NULL AND since IS NULL) AS n_orphans,
       count(*) FILTER (quarter_id > since) AS n_late,
       count(*) FILTER (sending > 1) AS n_repeats
FROM numbered LEFT JOIN known USING (primaryid)
GROUP BY ALL
