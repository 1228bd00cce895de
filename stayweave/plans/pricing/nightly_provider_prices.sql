SELECT master_id, price_date, domain_id, min(price) AS price,
       first(domain_hotel_id ORDER BY price, domain_hotel_id) AS domain_hotel_id,
       count(*) AS n_offers
FROM ${match_listings_to_masters}
JOIN ${daily_listing_prices} USING (domain_id, domain_hotel_id)
GROUP BY ALL
