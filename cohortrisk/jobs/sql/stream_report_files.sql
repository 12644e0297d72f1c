SELECT quarter_id, file_kind,
       count(DISTINCT file_path) AS n_files,
       count(*) FILTER (status != 'malformed') AS n_rows,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(DISTINCT field_values[list_position(names, 'primaryid')]) AS n_reports
FROM report_file_headers LEFT JOIN read_report_files USING (file_path, file_kind, quarter_id)
GROUP BY quarter_id, file_kind
