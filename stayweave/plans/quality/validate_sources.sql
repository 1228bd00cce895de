WITH by_key AS (SELECT *, true AS listed FROM ${listing_keys}),
     by_id AS (SELECT DISTINCT id AS hotel_id, true AS listed FROM listings),
     checked(table_name, record, has_key, listed, usable) AS (
    SELECT 'urls', to_json(urls), domain_hotel_id IS NOT NULL, listed, url <> ''
    FROM urls LEFT JOIN by_key USING (domain_id, domain_hotel_id)
    UNION ALL
    SELECT 'prices', to_json(prices), domain_hotel_id IS NOT NULL, listed,
           isfinite(final_amount_min) AND final_amount_min > 0
    FROM prices LEFT JOIN by_key USING (domain_id, domain_hotel_id)
    UNION ALL
    SELECT 'reviews', to_json(reviews), domain_hotel_id IS NOT NULL, listed, review_id IS NOT NULL
    FROM reviews LEFT JOIN by_key USING (domain_id, domain_hotel_id)
    UNION ALL
    SELECT 'amenities', to_json(amenities), hotel_id IS NOT NULL, listed, list_count([
        night_club, relax_spa, relax_massage, relax_steam_room, relax_outdoor_pool, relax_sauna
    ]) = 6
    FROM amenities LEFT JOIN by_id USING (hotel_id)
    UNION ALL
    SELECT 'quality', to_json(quality), hotel_id IS NOT NULL, listed,
           isfinite(cleanliness_score) AND isfinite(meal_score)
    FROM quality LEFT JOIN by_id USING (hotel_id)
)
SELECT table_name, count(record) AS n_rows, count(*) FILTER (NOT has_key) AS n_null_key,
       count(*) FILTER (has_key AND listed IS NULL) AS n_orphan,
       n_rows - count(DISTINCT record) AS n_repeated,
       n_rows - count(*) FILTER (usable) AS n_unusable
FROM (VALUES ('urls'), ('prices'), ('reviews'), ('amenities'), ('quality')) tables(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
