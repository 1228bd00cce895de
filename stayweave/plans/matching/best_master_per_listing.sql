WITH best AS (
    SELECT *
    FROM ${rule_links}
    QUALIFY strictness = min(strictness) OVER (PARTITION BY domain_id, domain_hotel_id)
)
SELECT domain_id, domain_hotel_id, coalesce(method, 'none') AS method,
       min(master_id) AS master_id, count(master_id) AS n_candidates
FROM ${keyed_listings}
LEFT JOIN best USING (domain_id, domain_hotel_id)
GROUP BY ALL
