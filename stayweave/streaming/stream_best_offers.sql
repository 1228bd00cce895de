SELECT master_id, current_price AS price, domain_id, domain_hotel_id, price_date,
       count(*) OVER hotel AS n_offers
FROM ${match_listings_to_masters}
JOIN ${stream_latest_prices} USING (domain_id, domain_hotel_id)
WINDOW hotel AS (PARTITION BY master_id)
QUALIFY row_number() OVER (hotel ORDER BY current_price, domain_id, domain_hotel_id) = 1
