WITH linked AS (
    SELECT DISTINCT domain_id, domain_hotel_id, true AS is_linked FROM ${match_listings_to_masters}
), crawls AS (
    SELECT domain_id, domain_hotel_id, count(*) AS n_crawls FROM listings GROUP BY ALL
)
SELECT domain_id, domain, sum(n_crawls)::BIGINT AS n_rows, count(*) AS n_listings,
       count(*) FILTER (status = 'no_address') AS n_no_address,
       count(*) FILTER (status = 'foreign') AS n_foreign,
       count(*) FILTER (status = 'unresolved') AS n_unresolved,
       count(*) FILTER (status = 'located') AS n_located,
       count(is_linked) AS n_linked, count(final_amount_min) FILTER (is_linked) AS n_priced
FROM ${resolve_listing_provinces}
JOIN crawls USING (domain_id, domain_hotel_id)
JOIN ${join_provider} USING (domain_id, domain_hotel_id)
JOIN ${join_prices} USING (domain_id, domain_hotel_id)
LEFT JOIN linked USING (domain_id, domain_hotel_id)
GROUP BY ALL
