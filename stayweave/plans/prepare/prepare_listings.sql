SELECT domain_id, domain_hotel_id, hotel_id, name, address,
       coalesce(star_number, 0) AS star_number,
       if(NOT isnan(overall_score), overall_score, 0) AS overall_score,
       checkin_time, checkout_time, coalesce(final_amount_min, 0) AS final_amount_min, url,
       province, province_id, domain, coalesce(review, 0) AS review
FROM ${located_listings}
JOIN ${join_prices} USING (domain_id, domain_hotel_id)
JOIN ${join_urls} USING (domain_id, domain_hotel_id)
JOIN ${join_provider} USING (domain_id, domain_hotel_id)
JOIN ${join_review_counts} USING (domain_id, domain_hotel_id)
