SELECT * FROM ${listing_keys} LEFT JOIN ${lowest_prices} USING (domain_id, domain_hotel_id)
