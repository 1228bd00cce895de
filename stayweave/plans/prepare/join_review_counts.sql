SELECT * FROM ${listing_keys} LEFT JOIN ${review_counts} USING (domain_id, domain_hotel_id)
