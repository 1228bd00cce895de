WITH daily AS ${daily_listing_prices}, nights AS (
    SELECT domain_id, domain_hotel_id, price_date + age AS price_date,
           arg_min(price, age) AS price, min(age) AS age_days
    FROM (SELECT *, unnest([0, 1, 2]) AS age FROM daily)
    GROUP BY ALL
)
SELECT *, avg(price) OVER (
    PARTITION BY domain_id, domain_hotel_id ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING
) AS mean_7d
FROM nights
WHERE price_date <= (SELECT max(price_date) FROM daily)
