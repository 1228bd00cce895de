SELECT DISTINCT domain_hotel_id || '_' || domain_id || strftime(price_date, '_%Y%m%d') AS price_key,
       domain_id, domain_hotel_id, price_date
FROM prices
