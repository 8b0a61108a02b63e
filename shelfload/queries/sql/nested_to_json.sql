SELECT record_id, details, metadata, images FROM clean_records
