SELECT DISTINCT * EXCLUDE (line_id, loaded_at) FROM trimmed
