SELECT id, domain_hotel_id, domain_id, name, address, star_number, overall_score,
       checkin_time, checkout_time, crawled_at
FROM listings
