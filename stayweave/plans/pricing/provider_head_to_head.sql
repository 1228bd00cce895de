WITH nightly AS ${nightly_provider_prices}
SELECT a.domain_id AS domain_a, b.domain_id AS domain_b, count(DISTINCT master_id) AS n_hotels,
       count(*) AS n_nights, count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (a.price > b.price) AS b_cheaper,
       count(*) FILTER (a.price = b.price) AS n_equal, geomean(a.price / b.price) AS price_ratio
FROM nightly a
JOIN nightly b USING (master_id, price_date)
WHERE a.domain_id < b.domain_id
GROUP BY ALL
