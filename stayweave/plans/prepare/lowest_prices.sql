SELECT domain_id, domain_hotel_id, min(final_amount_min) AS final_amount_min
FROM ${valid_prices}
GROUP BY ALL
