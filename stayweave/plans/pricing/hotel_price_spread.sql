WITH offers AS (
    SELECT master_id, domain_id, min(final_amount_min) AS price
    FROM ${match_listings_to_masters}
    JOIN ${lowest_prices} USING (domain_id, domain_hotel_id)
    GROUP BY ALL
)
SELECT master_id, count(*) AS n_providers, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price, first(domain_id ORDER BY price, domain_id) AS cheapest_domain_id,
       (max_price - min_price) / max_price AS saving_share
FROM offers
GROUP BY master_id
HAVING count(*) > 1
