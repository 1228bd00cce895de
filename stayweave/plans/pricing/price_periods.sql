WITH nights AS (
    SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY price_date)
            - row_number() OVER (PARTITION BY domain_id, domain_hotel_id, price ORDER BY price_date)
              AS period
    FROM ${daily_listing_prices}
)
SELECT domain_id, domain_hotel_id, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS n_nights, price,
       price / lag(price) OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY min(price_date))
           AS change_ratio
FROM nights
GROUP BY domain_id, domain_hotel_id, price, period
