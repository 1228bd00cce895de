WITH opinions AS (
    SELECT domain_id, domain_hotel_id, review_id,
           first(score ORDER BY crawled_at DESC, score)
               FILTER (isfinite(score) AND score > 0 AND score <= 10) AS score
    FROM reviews
    WHERE review_id IS NOT NULL
    GROUP BY ALL
)
SELECT master_id, count(review_id) AS n_reviews,
       count(DISTINCT domain_id) FILTER (review_id IS NOT NULL) AS n_providers,
       count(score) AS n_scored, avg(score) AS mean_score
FROM ${match_listings_to_masters}
LEFT JOIN opinions USING (domain_id, domain_hotel_id)
GROUP BY ALL
