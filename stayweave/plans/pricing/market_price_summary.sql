WITH hotels AS (
    SELECT id, masters.province_id, coalesce(star_number, 0) AS star_number,
           min(final_amount_min) AS price
    FROM ${match_listings_to_masters}
    JOIN ${lowest_prices} USING (domain_id, domain_hotel_id)
    JOIN masters ON id = master_id
    GROUP BY ALL
)
SELECT CASE grouping(province_id, star_number)
           WHEN 0 THEN 'province_stars' WHEN 1 THEN 'province' WHEN 2 THEN 'stars' ELSE 'all'
       END AS level,
       province_id, star_number, count(*) AS n_hotels, min(price) AS min_price,
       avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.9) AS p90_price
FROM hotels
GROUP BY CUBE (province_id, star_number)
HAVING count(*) > 0
