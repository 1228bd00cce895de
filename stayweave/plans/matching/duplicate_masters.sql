WITH namesakes AS (
    SELECT province_id, name_key, list(master_id ORDER BY master_id) AS master_ids,
           count(DISTINCT street_key) AS n_streets
    FROM ${keyed_masters}
    WHERE name_key <> ''
    GROUP BY ALL
    HAVING count(*) > 1
), linked AS (
    SELECT province_id, name_key, count(DISTINCT (domain_id, domain_hotel_id)) AS n_listings
    FROM ${match_listings_to_masters}
    GROUP BY ALL
)
SELECT namesakes.*, coalesce(n_listings, 0) AS n_listings
FROM namesakes
LEFT JOIN linked USING (province_id, name_key)
