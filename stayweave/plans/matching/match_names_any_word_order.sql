SELECT master_id, domain_id, domain_hotel_id, words, master.name_key = listing.name_key AS same_key
FROM ${keyed_masters} master
JOIN ${keyed_listings} listing USING (province_id, words)
