-- Reads hotels, which the enclosing statement defines as masters or as listings.
WITH keyed AS (
    SELECT *, string_split(address, ',')[1].strip_accents().lower().translate('đð', 'dd')
        .regexp_extract_all('[a-z0-9]+').array_to_string(' ') AS street
    FROM hotels
    LEFT JOIN ${normalize_hotel_names} USING (name)
    WHERE province_id BETWEEN 1 AND 63
)
SELECT * EXCLUDE (street),
       nullif(array_to_string(
           list_sort(list_distinct(regexp_extract_all(name_key, '[a-z0-9]+'))), ' '
       ), '') AS words,
       if(regexp_matches(street, '[0-9]') AND regexp_matches(street, '[a-z]'), street, NULL)
           AS street_key
FROM keyed
