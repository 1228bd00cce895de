SELECT DISTINCT domain_id, domain_hotel_id FROM listings
