SELECT province_id, name_key, count(*) AS n_listings, count(DISTINCT domain_id) AS n_providers,
       first(address ORDER BY domain_id, domain_hotel_id) AS address,
       min(final_amount_min) AS min_price
FROM ${keyed_listings}
JOIN ${best_master_per_listing} USING (domain_id, domain_hotel_id)
LEFT JOIN ${lowest_prices} USING (domain_id, domain_hotel_id)
WHERE method = 'none' AND name_key NOT IN ('', province)
GROUP BY ALL
HAVING n_providers > 1
