SELECT * EXCLUDE (table_id, uploaded_at) FROM parsed_lines
