WITH located AS (
    SELECT *,
           regexp_extract(
               file_path,
               '^(.*ASCII_([0-9]{4}Q[1-4]))/(DEMO|DRUG|REAC|OUTC)([0-9]{2}Q[1-4])\.txt$',
               ['folder', 'quarter_id', 'file_kind', 'short_quarter']) AS place
    FROM report_lines
)
SELECT file_path, line_no, line_text, place.folder, place.file_kind, place.quarter_id,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || '$', '("(?:[^"]|"")*"|[^$]*)\$', 1)] AS fields
FROM located
WHERE place.file_kind != '' AND ends_with(place.quarter_id, place.short_quarter)
