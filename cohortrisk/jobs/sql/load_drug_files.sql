SELECT file_path, line_no, quarter_id,
       field_values[list_position(names, 'primaryid')] AS primaryid,
       field_values[list_position(names, 'caseid')] AS caseid,
       field_values[list_position(names, 'drug_seq')] AS drug_seq,
       field_values[list_position(names, 'role_cod')] AS role_cod,
       field_values[list_position(names, 'drugname')] AS drugname,
       field_values[list_position(names, 'prod_ai')] AS prod_ai,
       field_values[list_position(names, 'route')] AS route,
       field_values[list_position(names, 'dose_vbm')] AS dose_vbm,
       field_values[list_position(names, 'dose_amt')] AS dose_amt,
       field_values[list_position(names, 'dose_unit')] AS dose_unit
FROM read_report_files JOIN report_file_headers USING (file_path, file_kind, quarter_id)
WHERE file_kind = 'DRUG' AND status != 'malformed'
