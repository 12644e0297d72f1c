SELECT file_path, folder, file_kind, quarter_id, fields AS names
FROM report_file_fields
WHERE is_header
