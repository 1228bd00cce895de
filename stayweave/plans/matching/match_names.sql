SELECT master_id, domain_id, domain_hotel_id, 0 AS distance FROM ${match_listings_to_masters}
