WITH offers AS (
    SELECT master_id, domain_id, domain_hotel_id, max(crawled_at) AS last_priced_at,
           epoch_us((SELECT max(crawled_at) FROM prices)) - epoch_us(max(crawled_at)) AS age
    FROM ${match_listings_to_masters}
    LEFT JOIN ${valid_prices} USING (domain_id, domain_hotel_id)
    GROUP BY master_id, domain_id, domain_hotel_id
), judged AS (
    SELECT *, coalesce(age <= 48 * 3600000000, false) AS is_fresh FROM offers
)
SELECT master_id, domain_id, domain_hotel_id, last_priced_at, age // 3600000000 AS age_hours,
       bool_or(is_fresh) OVER (PARTITION BY master_id) AS hotel_has_fresh_offer
FROM judged
QUALIFY NOT is_fresh
