WITH expected AS (
    SELECT folder,
           unnest(['DEMO', 'DRUG', 'REAC', 'OUTC']) AS file_kind,
           unnest([['primaryid', 'caseid', 'caseversion', 'i_f_code',
                    'mfr_dt', 'init_fda_dt', 'fda_dt',
                    'auth_num', 'mfr_num', 'mfr_sndr', 'lit_ref', 'age', 'age_grp', 'e_sub', 'wt',
                    'wt_cod', 'to_mfr', 'occp_cod', 'reporter_country', 'occr_country'],
                   ['primaryid', 'drugname', 'role_cod', 'route', 'dose_vbm'],
                   ['primaryid', 'pt'],
                   ['primaryid', 'outc_cod']]) AS required
    FROM (SELECT DISTINCT folder FROM report_file_headers)
), counted AS (
    SELECT file_path, count(field_values) AS n_good, count(*) - count(field_values) AS n_bad
    FROM read_report_files
    GROUP BY file_path
), checked AS (
    SELECT folder, file_kind, names IS NOT NULL AS present,
           coalesce(n_good, 0) AS n_rows, coalesce(n_bad, 0) AS n_malformed,
           CASE WHEN present THEN coalesce(array_to_string(
               list_sort([name FOR name IN required IF NOT list_contains(names, name)]), ', '), '')
           END AS missing_columns
    FROM expected
    LEFT JOIN report_file_headers USING (folder, file_kind)
    LEFT JOIN counted USING (file_path)
)
SELECT *, bool_and(present AND missing_columns = '') OVER (PARTITION BY folder) AS usable
FROM checked
