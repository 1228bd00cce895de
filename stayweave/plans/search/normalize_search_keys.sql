SELECT DISTINCT search_key, translate(lower(strip_accents(search_key)), 'đð', 'dd')
    .regexp_replace('^[\x00- ]+|[\x00- ]+\z', '', 'g') AS normalized_key
FROM requests
