SELECT master_id, domain_id, domain_hotel_id, street_key,
       coalesce(nullif(master.name_key, '') = listing.name_key, false) AS linked_by_name
FROM ${keyed_masters} master
JOIN ${keyed_listings} listing USING (province_id, street_key)
