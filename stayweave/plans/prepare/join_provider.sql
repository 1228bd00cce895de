SELECT domain_id, domain_hotel_id, name AS domain
FROM ${listing_keys}
LEFT JOIN providers ON id = domain_id
