WITH clean_listings AS ${prepare_listings}
SELECT * FROM ${hotel_offers} WHERE name <> ''
