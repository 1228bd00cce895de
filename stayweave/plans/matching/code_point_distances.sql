-- Reads texts(a, b), which the enclosing statement defines. DuckDB counts edits in bytes, so the
-- characters of a pair that is not plain ASCII are first given one byte each.
WITH lettered AS (
    SELECT *, CASE WHEN strlen(a || b) = length(a || b) THEN ''
                   ELSE array_to_string(list_distinct(string_split(a || b, '')), '') END AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM texts
)
SELECT * EXCLUDE (letters, bytes), CASE
    WHEN letters = '' THEN levenshtein(a, b)
    ELSE levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))
END::INT AS distance
FROM lettered
