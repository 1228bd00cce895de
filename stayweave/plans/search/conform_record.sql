SELECT id, provider, name, address, price, rank, review, star_number, overall_score,
       checkin_time, checkout_time, suggest
FROM ${ranked_hotels}
