WITH hotels AS (SELECT id AS master_id, * EXCLUDE (id, description) FROM masters)
SELECT * FROM ${match_keys}
