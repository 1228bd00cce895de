SELECT price_key, domain_id, domain_hotel_id, price_date,
       first(final_amount_min ORDER BY crawled_at DESC, final_amount_min) AS price,
       count(*) AS n_crawls
FROM ${valid_prices}
JOIN ${price_key} USING (domain_id, domain_hotel_id, price_date)
GROUP BY ALL
