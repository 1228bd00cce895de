WITH typed AS (
    SELECT normalized_key, count(*) AS n_requests
    FROM ${distinct_requests}
    ANTI JOIN provinces ON name_no_accent = normalized_key
    WHERE normalized_key <> ''
    GROUP BY ALL
), targets AS (
    SELECT DISTINCT name_no_accent AS target FROM provinces WHERE id BETWEEN 1 AND 63
), as_address AS (
    WITH listings AS (SELECT normalized_key AS address FROM typed)
    SELECT address AS normalized_key, target AS named
    FROM ${extract_address_place}
    LEFT JOIN locality_aliases ON locality = place
    JOIN targets ON target = coalesce(province, place)
), as_typo AS (
    WITH texts AS (
        SELECT normalized_key AS a, target AS b
        FROM typed
        JOIN targets ON abs(length(normalized_key) - length(target)) <= 2
    )
    SELECT a AS normalized_key, first(b ORDER BY distance, b) AS nearest
    FROM ${code_point_distances}
    WHERE distance <= 2
    GROUP BY ALL
)
SELECT normalized_key, n_requests,
       CASE WHEN named IS NOT NULL THEN 'address' WHEN nearest IS NOT NULL THEN 'spelling'
            ELSE 'none' END AS method,
       coalesce(named, nearest) AS province
FROM typed
LEFT JOIN as_address USING (normalized_key)
LEFT JOIN as_typo USING (normalized_key)
