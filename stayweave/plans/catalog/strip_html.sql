-- DuckDB has no lookahead, so the start of an anchor is matched first and put back.
SELECT DISTINCT description, coalesce(description, '')
    .regexp_replace('(</?a[>\s\v])|<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '\1', 'g')
    .regexp_replace('^[\x00- ]+|[\x00- ]+\z', '', 'g') AS display_text
FROM masters
