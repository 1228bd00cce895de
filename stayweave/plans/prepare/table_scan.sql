SELECT * FROM masters WHERE province_id IS NOT NULL
