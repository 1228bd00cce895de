SELECT domain_id, domain_hotel_id, count(review_id) AS review
FROM reviews
WHERE domain_hotel_id IS NOT NULL
GROUP BY ALL
