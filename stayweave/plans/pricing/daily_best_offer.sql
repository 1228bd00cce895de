WITH best AS (
    SELECT master_id, price_date, price, domain_id, domain_hotel_id,
           sum(n_offers) OVER night::BIGINT AS n_offers,
           lead(price) OVER (night ORDER BY price, domain_id) AS runner_up_price
    FROM ${nightly_provider_prices}
    WINDOW night AS (PARTITION BY master_id, price_date)
    QUALIFY row_number() OVER (night ORDER BY price, domain_id) = 1
)
SELECT *, domain_id <> lag(domain_id, 1, domain_id)
    OVER (PARTITION BY master_id ORDER BY price_date) AS provider_changed
FROM best
