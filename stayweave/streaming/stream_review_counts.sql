SELECT domain_id, domain_hotel_id, count(review_id) AS review,
       count(DISTINCT review_id) AS n_distinct, max(crawled_at) AS last_crawled_at
FROM reviews
WHERE domain_hotel_id IS NOT NULL
GROUP BY ALL
