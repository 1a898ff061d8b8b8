SELECT * EXCLUDE (file_id) FROM loaded_rows
