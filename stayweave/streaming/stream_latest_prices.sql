SELECT domain_id, domain_hotel_id, final_amount_min AS current_price, price_date, crawled_at,
       min(final_amount_min) OVER listing AS lowest_price
FROM ${valid_prices}
WINDOW listing AS (PARTITION BY domain_id, domain_hotel_id)
QUALIFY row_number() OVER (listing ORDER BY price_date DESC, crawled_at DESC, final_amount_min) = 1
