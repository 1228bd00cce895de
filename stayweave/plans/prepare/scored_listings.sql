-- Reads clean_listings, which the enclosing statement defines.
SELECT clean_listings.*, scoreservice,
       1 / (1 + exp(-final_amount_min / 2000000)) AS price_score,
       coalesce(scoreservice / price_score, 0) AS rank,
       format('{:,}', round_even(final_amount_min, 0)::HUGEINT) AS price
FROM clean_listings
LEFT JOIN ${service_score} USING (hotel_id)
