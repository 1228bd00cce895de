SELECT DISTINCT requests.*, normalized_key
FROM requests
LEFT JOIN ${normalize_search_keys} USING (search_key)
