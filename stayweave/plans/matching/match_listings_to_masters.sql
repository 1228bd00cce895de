SELECT master_id, domain_id, domain_hotel_id, province_id, name_key
FROM ${keyed_masters}
JOIN ${keyed_listings} USING (province_id, name_key)
WHERE name_key <> ''
