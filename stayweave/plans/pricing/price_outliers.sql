WITH crawls AS (
    SELECT domain_id, domain_hotel_id, final_amount_min AS amount,
           median(final_amount_min) OVER listing AS median_price
    FROM ${valid_prices}
    WINDOW listing AS (PARTITION BY domain_id, domain_hotel_id)
    QUALIFY count(*) OVER listing >= 5
)
SELECT *, if(amount > median_price, 'high', 'low') AS direction, count(*) AS n_rows
FROM crawls
WHERE amount > 10 * median_price OR 10 * amount < median_price
GROUP BY ALL
