SELECT file_path, line_no, file_kind, quarter_id,
       CASE WHEN len(fields) > len(names) THEN 'malformed'
            WHEN len(fields) < len(names) THEN 'short'
            ELSE 'ok' END AS status,
       CASE WHEN status != 'malformed'
            THEN [CASE WHEN NOT list_contains(markers, field) THEN field END
                  FOR field IN list_resize(fields, len(names))] END AS field_values
FROM report_file_fields
JOIN report_file_headers USING (file_path, file_kind, quarter_id)
JOIN missing_markers ON true
WHERE NOT is_header AND line_text != ''
