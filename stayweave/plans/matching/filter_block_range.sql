SELECT * FROM masters WHERE province_id BETWEEN 1 AND 63
