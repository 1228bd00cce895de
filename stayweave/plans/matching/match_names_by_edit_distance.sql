WITH texts AS (
    SELECT master_id, domain_id, domain_hotel_id, master.name_key AS a, listing.name_key AS b
    FROM ${keyed_masters} master
    JOIN ${keyed_listings} listing USING (province_id)
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 2
)
SELECT master_id, domain_id, domain_hotel_id, distance
FROM ${code_point_distances}
WHERE distance <= 2
