WITH clean_listings AS ${early_listings}
SELECT * EXCLUDE (domain_id, domain_hotel_id, final_amount_min) FROM ${hotel_offers} WHERE name <> ''
