WITH by_name AS (
    SELECT master_id, domain_id, domain_hotel_id, true AS was_linked FROM ${match_listings_to_masters}
), judged AS (
    SELECT master_id, domain_id, domain_hotel_id, is_match
    FROM ${verdicts}
    JOIN ${keyed_masters} USING (master_id)
    JOIN ${keyed_listings} USING (domain_id, domain_hotel_id, province_id)
), offers AS (
    WITH clean_listings AS ${prepare_listings}
    SELECT *, coalesce(is_match, was_linked) AS is_linked,
           (final_amount_min = 0, final_amount_min, domain_id, domain_hotel_id) AS place
    FROM by_name
    FULL JOIN judged USING (master_id, domain_id, domain_hotel_id)
    JOIN ${scored_listings} USING (domain_id, domain_hotel_id)
    WHERE was_linked OR is_match
)
SELECT master_id AS id,
       CASE WHEN count(was_linked) = 0 THEN 'inserted' WHEN bool_or(is_linked) THEN 'updated'
            ELSE 'deleted' END AS action,
       count(*) - count(was_linked) AS n_added,
       count(*) FILTER (NOT is_linked) AS n_removed,
       first(domain ORDER BY place) FILTER (is_linked) AS provider,
       first(price ORDER BY place) FILTER (is_linked) AS price,
       first(rank ORDER BY place) FILTER (is_linked) AS rank,
       count(*) FILTER (is_linked) AS n_offers
FROM offers
GROUP BY master_id
HAVING n_added + n_removed > 0
