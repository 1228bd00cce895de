SELECT *
FROM prices
WHERE domain_hotel_id IS NOT NULL AND isfinite(final_amount_min) AND final_amount_min > 0
