WITH counts AS (
    SELECT 'listings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM listings
    UNION ALL BY NAME
    SELECT 'masters' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM masters
    UNION ALL BY NAME
    SELECT 'prices' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM prices
    UNION ALL BY NAME
    SELECT 'urls' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM urls
    UNION ALL BY NAME
    SELECT 'amenities' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM amenities
    UNION ALL BY NAME
    SELECT 'quality' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM quality
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM reviews
    UNION ALL BY NAME
    SELECT 'provinces' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM provinces
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM providers
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
