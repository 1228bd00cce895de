SELECT domain_id, domain_hotel_id, place
FROM ${dedupe_by_key}
JOIN ${extract_address_place} USING (address)
