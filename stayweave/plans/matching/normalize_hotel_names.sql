WITH segments AS (
    SELECT name, coalesce(
        list_filter(string_split(standard_name, ', '), lambda part: part <> '')[-1], ''
    ) AS text
    FROM ${rewrite_terms}
)
SELECT name, regexp_replace(
    if(contains(text, '('), regexp_extract(string_split(text, '(')[-1], '(.*)\)', 1), text),
    '^[\x00- ]+|[\x00- ]+\z', '', 'g'
) AS name_key
FROM segments
