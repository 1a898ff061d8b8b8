SELECT request_id, list_name, record_no, field_name, int_value, error
FROM posted_fields WHERE is_integer
