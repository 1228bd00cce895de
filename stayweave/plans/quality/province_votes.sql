WITH homes AS (
    SELECT name_key, min(province_id) AS vote
    FROM ${keyed_masters}
    WHERE name_key <> ''
    GROUP BY ALL
    HAVING count(DISTINCT province_id) = 1
)
SELECT domain_id, domain_hotel_id, place, vote
FROM ${resolve_listing_provinces}
JOIN ${dedupe_by_key} USING (domain_id, domain_hotel_id)
LEFT JOIN ${normalize_hotel_names} USING (name)
LEFT JOIN homes USING (name_key)
WHERE status = 'unresolved'
