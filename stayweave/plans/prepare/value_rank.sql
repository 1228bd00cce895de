SELECT domain_id, domain_hotel_id, rank FROM ${score_listings}
