WITH daily AS ${daily_listing_prices}, nights AS (
    SELECT province_id, today.price_date, count(*) AS n_listings,
           geomean(today.price / yesterday.price) AS daily_ratio
    FROM ${located_listings}
    JOIN daily today USING (domain_id, domain_hotel_id)
    JOIN daily yesterday USING (domain_id, domain_hotel_id)
    WHERE today.price_date = yesterday.price_date + 1
    GROUP BY ALL
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY province_id ORDER BY price_date) AS price_index
FROM nights
